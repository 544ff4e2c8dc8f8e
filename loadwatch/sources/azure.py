"""Paths and authentication settings for tables in Azure Data Lake Storage."""

# Hadoop's OAuth token provider for service principal authentication.
_CLIENT_CREDENTIALS_PROVIDER = (
    "org.apache.hadoop.fs.azurebfs.oauth2.ClientCredsTokenProvider"
)


def abfs_path(account: str, container: str, folder: str = "") -> str:
    """Build the ABFS URI of `folder`, for use as a `Storage` root or a `Table` path."""
    if not account or not container:
        raise ValueError("both a storage account and a container are required")
    return f"abfss://{container}@{_host(account)}/{folder.strip('/')}"


def service_principal_settings(
    account: str, tenant_id: str, client_id: str, client_secret: str
) -> dict[str, str]:
    """Return the Spark session settings for OAuth authentication to one storage account."""
    endpoint = f"https://login.microsoftonline.com/{tenant_id}/oauth2/token"
    settings = {
        "auth.type": "OAuth",
        "oauth.provider.type": _CLIENT_CREDENTIALS_PROVIDER,
        "oauth2.client.id": client_id,
        "oauth2.client.secret": client_secret,
        "oauth2.client.endpoint": endpoint,
    }
    return {
        f"fs.azure.account.{key}.{_host(account)}": value
        for key, value in settings.items()
    }


def _host(account: str) -> str:
    return f"{account}.dfs.core.windows.net"
