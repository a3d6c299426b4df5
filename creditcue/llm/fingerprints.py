"""Document fingerprints based on content-defined chunking.

A rolling gear hash determines chunk boundaries, so an edit only shifts nearby boundaries and all
other chunks keep their digests. Chunking is normalised as in Xia et al., "FastCDC": the boundary
condition is stricter before the target size and looser after it, which evens out chunk sizes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    coalesce,
    lit,
    size,
    try_divide,
)

from creditcue.llm.batches import with_computed_columns

# A fingerprint entry is one positive integer: a chunk's digest, with its length in the low bits.
_LENGTH_MASK = 0xFFFF
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_NORMALISATION = 4


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker with minimum, target and maximum chunk sizes in bytes.

    Only the last chunk of a text can be shorter than ``smallest``.
    """

    smallest: int = 16
    usual: int = 48
    largest: int = 256

    def __post_init__(self) -> None:
        # The 16-byte hash window must not extend into the previous chunk.
        if not 16 <= self.smallest <= self.usual <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                "chunk sizes must be in rising order, from 16 to 65,535 bytes"
            )

    def split(self, texts: Sequence[bytes]) -> list[list[bytes]]:
        """Split each text into chunks, preserving order."""
        data = b"".join(texts)
        hashes = gear_hashes(data)
        threshold = 2**16 // self.usual
        strict_matches = (hashes < threshold // _NORMALISATION).tobytes()
        loose_matches = (hashes < threshold * _NORMALISATION).tobytes()
        all_chunks, start = [], 0
        for text in texts:
            chunks, end = [], start + len(text)
            while start < end:
                target_position = start + self.usual - 1
                max_end = start + self.largest
                boundary = (
                    strict_matches.find(1, start + self.smallest - 1, target_position)
                    + 1
                    or loose_matches.find(1, target_position, max_end) + 1
                    or max_end
                )
                boundary = min(boundary, end)
                chunks.append(data[start:boundary])
                start = boundary
            all_chunks.append(chunks)
        return all_chunks


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit ``hash = 2 * hash + gear[byte]`` at every byte by window doubling."""
    hashes = _GEAR.take(np.frombuffer(data, np.uint8))
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    return hashes


def with_fingerprints(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    *,
    text_column: str = "text",
    output_column: str = "fingerprint",
) -> DataFrame:
    """Add the sorted, distinct chunk digests of each full text, in one pass without a shuffle.

    Null and empty texts get an empty fingerprint. Identical texts get identical fingerprints, and
    duplicate chunks within a text count once. An existing ``output_column`` is replaced, and empty
    input produces empty output.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[Sequence]:
        digest = xxhash.xxh3_64_intdigest
        fingerprints = [
            sorted({digest(chunk) & _DIGEST_MASK | len(chunk) for chunk in chunks})
            for chunks in chunker.split(texts)
        ]
        return [fingerprints]

    return with_computed_columns(
        docs,
        [text_column],
        compute_fingerprints,
        f"`{output_column}` array<bigint>",
        1 << 18,
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the byte-weighted fraction of fingerprint ``query`` found in ``reference`` (0 to 1).

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        _sum_chunk_bytes(array_intersect(query, reference)), _sum_chunk_bytes(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def _sum_chunk_bytes(fingerprint: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        fingerprint, zero, lambda acc, entry: acc + entry.bitwiseAND(_LENGTH_MASK)
    )
