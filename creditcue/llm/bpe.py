"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Merges are vectorised over the distinct words in a few megabytes of text. Symbols are stored in one
flat array, and each adjacent pair's rank is found by binary search over the sorted pair keys. Each
iteration merges the lowest-ranked pair in every word and removes finished words from the array.
Very long words merge several pairs per iteration when those pairs are too far apart to interact.
"""

import json
import re
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from creditcue.llm.batches import as_strings, with_computed_columns

# Token ids are stored as little-endian uint32 so that a trainer can memory-map them.
ID_TYPE = np.dtype("<u4")

# Default word pattern for byte-level tokenizers that do not define their own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The common whitespace normalizer, and an equivalent pattern that skips single spaces.
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_IRREGULAR_SPACE = re.compile(r"[^\S\x1c-\x1f](?:[^\S\x1c-\x1f]+|(?<! ))")
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 4 << 20
_WORD_BATCH_SIZE = 1 << 14


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable ones to themselves, others to U+0100 onward."""
    extra_code_points = iter(range(256, 512))
    printable = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    return [
        chr(byte if printable[byte] else next(extra_code_points)) for byte in range(256)
    ]


def _get_config_steps(section: Mapping | None, key: str) -> list[Mapping]:
    return section.get(key, [section]) if section else []


class PreTokenizer:
    """Splits text into words that are encoded independently. Each added token is its own word."""

    def __init__(self, config: Mapping) -> None:
        self._normalizers = _get_config_steps(config["normalizer"], "normalizers")
        for step in self._normalizers:
            is_known_type = step["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
            _require_supported(
                is_known_type or "Regex" in step.get("pattern", ()),
                f"the normalizer {step}",
            )
        *splits, byte_level = _get_config_steps(
            config["pre_tokenizer"], "pretokenizers"
        ) or [{"type": None}]
        _require_supported(
            byte_level["type"] == "ByteLevel", "a vocabulary that is not byte-level"
        )
        _require_supported(
            not byte_level["add_prefix_space"], "a space added before the text"
        )
        patterns = [_BYTE_LEVEL_PATTERN] if byte_level.get("use_regex", True) else []
        for step in splits:
            _require_supported(
                step.get("invert") and step["behavior"] == "Removed",
                f"the splitter {step}",
            )
            patterns.append(step["pattern"]["Regex"])
        _require_supported(len(patterns) == 1, "any number of word patterns but one")
        self._word = regex.compile(patterns[0])

        for token in config["added_tokens"]:
            options = [token[option] for option in ("single_word", "lstrip", "rstrip")]
            is_literal = not any(options) and not (
                token["normalized"] and self._normalizers
            )
            _require_supported(is_literal, f"the added token {token}")
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, added_tokens)) or '(?!)'})"
        )

    def split(self, text: str) -> list[str | bytes]:
        """Split ``text`` into words, representing added tokens by :func:`_added_token_key`."""
        first, *rest = self._added.split(text)
        words = self._word.findall(self._normalize(first))
        for token, segment in zip(rest[0::2], rest[1::2]):
            words.append(_added_token_key(token))
            words += self._word.findall(self._normalize(segment))
        return words

    def _normalize(self, text: str) -> str:
        for step in self._normalizers:
            if step["type"] == "Lowercase":
                # Tokenizers lowercase per character, so the final-sigma rule does not apply.
                text = text.replace("Σ", "σ").lower()
            elif step == _WHITESPACE_NORMALISER:
                text = _IRREGULAR_SPACE.sub(" ", text)
            elif step["type"] == "Replace":
                text = step["content"].join(regex.split(step["pattern"]["Regex"], text))
            else:
                text = unicodedata.normalize(step["type"], text)
        return text


def _added_token_key(token: str) -> bytes:
    """Prefix an added token with an invalid UTF-8 byte so that it cannot collide with a word."""
    return b"\xff" + token.encode()


def _require_supported(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"{feature} is not supported")


class MergeTable:
    """Applies a vocabulary's BPE merge rules to batches of words."""

    def __init__(self, model: Mapping) -> None:
        _require_supported(model["type"] == "BPE", f"the model {model['type']}")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = np.array([vocab[byte] for byte in _bytes_to_unicode()], np.int32)
        self._final = np.array(
            [vocab[byte + suffix] for byte in _bytes_to_unicode()], np.int32
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._longest_token = max(map(len, vocab))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word. Words must be non-empty binary values."""
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        last_positions = lengths.cumsum() - 1
        symbols = self._inner[data]
        symbols[last_positions] = self._final[data[last_positions]]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ranks = self._rank_pairs(symbols, word_ids, np.arange(len(symbols)))

        finished_symbols, finished_word_ids = [], []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word_ids[1:] != word_ids[:-1]))
            lengths = np.diff(starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished = np.flatnonzero(~is_active)
            finished_symbols.append(symbols[finished])
            finished_word_ids.append(word_ids[finished])

            # For shorter words, every pair's window already covers the whole word.
            if lengths.max() > 2 * self._longest_token:
                min_ranks = self._lowest_within_reach(ranks, word_ids, starts)
            candidates = np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE))
            merge_positions = _without_overlaps(candidates, ranks)
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            ranks[merge_positions] = ranks[merge_positions - 1] = -1
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._rank_pairs(symbols, word_ids, stale)

        word_ids = np.concatenate(finished_word_ids)
        offsets = np.append(0, np.bincount(word_ids).cumsum())
        token_ids = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return pa.ListArray.from_arrays(offsets, token_ids)

    def _lowest_within_reach(
        self, ranks: np.ndarray, word_ids: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank across each pair's block and the adjacent blocks in its word.

        The block size is the maximum token length. A token that starts forming outside this window
        cannot extend to the pair, so a pair with this rank is safe to merge independently.
        """
        starts = np.union1d(word_starts, np.arange(0, len(ranks), self._longest_token))
        block_min = np.minimum.reduceat(ranks, starts)
        window_min = block_min.copy()
        same_word = word_ids[starts[1:]] == word_ids[starts[:-1]]
        np.minimum(window_min[1:], block_min[:-1], out=window_min[1:], where=same_word)
        np.minimum(window_min[:-1], block_min[1:], out=window_min[:-1], where=same_word)
        return np.repeat(window_min, np.diff(starts, append=len(ranks)))

    def _rank_pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, left: np.ndarray
    ) -> np.ndarray:
        """Return the rank of the within-word pair at each position in ``left``, or ``_NO_MERGE``."""
        right = np.minimum(left + 1, len(symbols) - 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        indices = self._keys.searchsorted(keys)
        found = (
            (self._keys[indices] == keys)
            & (word_ids[left] == word_ids[right])
            & (left < right)
        )
        return np.where(found, self._ranks[indices], _NO_MERGE)


def _without_overlaps(places: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so that ``aaa`` merges from the left.

    A run is deferred if an identical pair precedes it, because its alignment is not yet known.
    """
    run_starts = np.maximum.accumulate(
        np.where(np.diff(places, prepend=-2) > 1, places, 0)
    )
    return places[
        ((places - run_starts) & 1 == 0) & (ranks[run_starts - 1] != ranks[places])
    ]


class BytePairCodec:
    """Converts between text and token ids without adding special tokens, truncating or padding."""

    def __init__(self, config: Mapping) -> None:
        self._splitter = PreTokenizer(config)
        self._merges = MergeTable(config["model"])
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added_words = pa.array(map(_added_token_key, added_vocab), pa.binary())
        self._added_ids = pa.array(
            [[token_id] for token_id in added_vocab.values()], pa.list_(pa.int32())
        )

        decoder = (config["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        vocab = {**config["model"]["vocab"], **added_vocab}
        id_to_bytes = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            is_byte_level = decoder and token not in added_vocab
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())
        self._separator = b"" if decoder else b" "

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a codec from ``tokenizer.json``. The file is only needed on the driver."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        words = [pa.array(self._splitter.split(text), pa.binary()) for text in texts]
        dict_array = pa.concat_arrays([self._added_words, *words]).dictionary_encode()
        distinct_words = dict_array.dictionary
        n_added = len(self._added_words)
        encoded = [
            self._merges.encode(distinct_words[start : start + _WORD_BATCH_SIZE])
            for start in range(n_added, len(distinct_words), _WORD_BATCH_SIZE)
        ]
        ids_per_word = pa.concat_arrays([self._added_ids, *encoded]).take(
            dict_array.indices[n_added:]
        )
        offsets = ids_per_word.offsets.to_numpy()[np.cumsum([0, *map(len, words)])]
        ids = ids_per_word.values.to_numpy().astype(ID_TYPE)
        return [ids[start:end] for start, end in pairwise(offsets)]

    def decode(self, sequences: Sequence[np.ndarray]) -> list[str]:
        """Decode each id sequence. Tokens are joined with spaces if no decoder is configured."""
        ids = np.concatenate(sequences)
        tokens = self._spellings.take(pa.array(ids, mask=ids >= len(self._spellings)))
        offsets = np.cumsum([0, *map(len, sequences)])
        offsets -= pc.indices_nonzero(tokens.is_null()).to_numpy().searchsorted(offsets)
        tokens_per_text = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        return as_strings(pc.binary_join(tokens_per_text, self._separator).to_pylist())


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as ``ID_TYPE``, in one pass without a shuffle.

    If ``decode`` is set, also add the round-tripped text as ``decoded``. Null and empty texts have
    no tokens, and long texts are not truncated. Pairs of equal rank merge from left to right.
    Duplicate rows get identical results, existing output columns are replaced, and empty input
    produces empty output.
    """

    def encode_batch(texts: list[bytes]) -> list[Sequence]:
        sequences = codec.encode(as_strings(texts))
        columns = [
            [len(ids) for ids in sequences],
            [ids.tobytes() for ids in sequences],
        ]
        return [*columns, codec.decode(sequences)] if decode else columns

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    return with_computed_columns(
        docs, [text_column], encode_batch, schema, _SLICE_BYTES
    )


def decode_ids(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded``. Nulls decode to an empty string, and unknown ids are skipped."""

    def decode_batch(packed_ids: list[bytes]) -> list[Sequence]:
        return [codec.decode([np.frombuffer(ids, ID_TYPE) for ids in packed_ids])]

    return with_computed_columns(
        df, [ids_column], decode_batch, "decoded string", _SLICE_BYTES
    )
