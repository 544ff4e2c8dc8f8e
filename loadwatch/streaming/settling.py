"""Determine when a micro-batch is complete from the progress of each source partition."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import timedelta

_MIN_LONG = -(2**63)


@dataclass(frozen=True)
class Frontier:
    """A monotonic watermark: micro-batches with IDs below `settled_below` are considered complete.

    A micro-batch is complete once every source seen so far, such as each topic partition, has
    advanced to a later one. It is also considered complete after a timeout, so that an idle source
    cannot block alerts indefinitely.
    """

    settled_below: int = _MIN_LONG
    reached: dict[str, int] = field(
        default_factory=dict
    )  # max micro-batch ID per source
    waiting: list[tuple[float, int]] = field(
        default_factory=list
    )  # (Unix time, max micro-batch ID)

    def advanced(
        self, max_ids: Mapping[str, int], now: float, max_wait: timedelta
    ) -> "Frontier":
        """Return the frontier after a trigger, given its maximum micro-batch ID per source."""
        reached = self.reached | {
            s: max(n, self.reached.get(s, n)) for s, n in max_ids.items()
        }
        pending = (
            [*self.waiting, (now, max(max_ids.values()))] if max_ids else self.waiting
        )
        expired_bounds = [
            n + 1 for since, n in pending if now - since >= max_wait.total_seconds()
        ]
        watermark = max(
            self.settled_below,
            min(reached.values(), default=_MIN_LONG),
            *expired_bounds
        )
        return Frontier(
            watermark, reached, [(since, n) for since, n in pending if n >= watermark]
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Frontier":
        return cls(**json.loads(text))
