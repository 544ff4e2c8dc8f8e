"""Executor-side helpers that batch whole texts into size-bounded blocks and tokenize them into arrays."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

TextKernel = Callable[[pa.Array], Mapping[str, Sequence]]

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def add_text_columns(
    docs: DataFrame,
    kernel: TextKernel,
    schema: str,
    text: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to each block of texts, without a shuffle."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct))

    @F.arrow_udf(struct)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in split_into_blocks(texts, block_bytes):
                outputs = kernel(texts[rows])
                columns = [
                    pa.array(outputs[f.name], f.type, from_pandas=True) for f in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Reuse an output column's name for the temporary struct so it cannot overwrite another column.
    temp_col = struct.names[0]
    computed = docs.withColumn(
        temp_col, apply_kernel(sanitized_text() if text is None else text)
    )
    return computed.withColumns({name: F.col(temp_col)[name] for name in struct.names})


def split_into_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return contiguous row slices, each exceeding `block_bytes` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // block_bytes, return_index=True)
    offsets = [*starts.tolist(), len(texts)]
    return [slice(start, end) for start, end in zip(offsets, offsets[1:])]


def replace_ascii_punctuation(texts: pa.Array) -> pa.Array:
    """Replace every non-alphanumeric ASCII character with a space."""
    compact = pa.concat_arrays([texts])
    validity, offsets, data = compact.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return pa.Array.from_buffers(
        compact.type, len(compact), [validity, offsets, translated]
    )


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything but Unicode letters, marks and digits with spaces."""
    # Most punctuation is ASCII, which the regex skips because the byte translation table is faster.
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    return replace_ascii_punctuation(lowered)


def break_long_words(texts: pa.Array, length: int) -> pa.Array:
    """Insert a space after every `length` consecutive non-whitespace characters."""
    return pc.replace_substring_regex(texts, rf"\S{{{length}}}", r"\0 ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def contains_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the regex."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """A block's flattened words, dictionary-encoded so expensive work runs once per distinct word."""

    distinct: pa.Array
    codes: np.ndarray  # for each word, its index in `distinct`
    text: np.ndarray  # for each word, the index of its text
    bounds: np.ndarray  # word offsets: text i spans bounds[i]:bounds[i + 1]

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split the texts on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_idx = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_idx, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.codes)) - self.bounds[self.text]

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, word_values, len(self.bounds) - 1)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word. The caller must handle n-grams that cross text boundaries."""
    ngram_hashes = np.zeros_like(word_hashes)
    for lag in reversed(range(min(n, len(ngram_hashes)))):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes[lag:] += word_hashes[: len(ngram_hashes) - lag]
    return ngram_hashes
