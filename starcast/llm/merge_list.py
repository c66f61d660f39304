"""The merge list of a byte-level BPE tokenizer, and a bound on the lookahead needed to finalise a token."""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.words import lengths_to_offsets

# Bytes that tokenizer files encode as their own Latin-1 character. The rest map to U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Sentinel ranks: no rule merges the symbol with the next, it is last in its piece, or its rank must be recomputed.
_NO_RULE = 2**30
_LAST = 2**30 + 1
_STALE = 2**30 + 2


class MergeList:
    """BPE merge rules in priority order, with the ids of the ``vocab`` and the ``special_tokens``.

    Every byte must be a token, and every rule must merge bytes or tokens from earlier rules into a
    new token, as BPE training guarantees. Otherwise the ``lookahead`` bound does not hold.
    """

    def __init__(
        self,
        vocab: Mapping[bytes, int],
        rules: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ) -> None:
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in rules:
            if not {left, right} <= known_tokens or left + right in known_tokens:
                raise ValueError(f"the rule {left!r} + {right!r} is out of order")
            known_tokens.add(left + right)

        id_to_bytes = {token_id: token for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        self.special = dict(special_tokens)
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )
        self.lengths = pc.binary_length(self.spellings).to_numpy()
        self.lookahead = sufficient_lookahead(rules)
        self._byte_ids = np.array(
            [vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in rules], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in rules], np.int32
        )

    @classmethod
    def load(cls, path: str) -> "MergeList":
        """Load a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processor settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without further options"
            )
        unprintable_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
        to_latin1 = {
            0x100 + index: byte for index, byte in enumerate(unprintable_bytes)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(to_latin1).encode("latin-1")

        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocab = {
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        }
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        return cls(
            vocab,
            [(to_bytes(left), to_bytes(right)) for left, right in rules],
            special_tokens,
        )

    def apply(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each piece ``data[offsets[i]:offsets[i + 1]]``. Pieces must be non-empty.

        Vectorised across pieces: each iteration applies every piece's highest-priority rule wherever it matches.
        """
        ids = self._byte_ids[data]
        positions = np.arange(len(data))
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _LAST
        while len(positions):
            ends = np.flatnonzero(ranks == _LAST) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks < _NO_RULE
            matches = np.flatnonzero(is_active & (ranks == min_ranks))
            # When matches overlap, as in "aaaa", merge every second one, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
            )
            matches = matches[(matches - run_starts) % 2 == 0]

            ids[positions[matches]], ids[positions[matches + 1]] = (
                self._results[ranks[matches]],
                -1,
            )
            ranks[matches] = np.where(ranks[matches + 1] == _LAST, _LAST, _STALE)
            ranks[matches - 1] = np.where(ranks[matches - 1] == _LAST, _LAST, _STALE)
            is_active[matches + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks == _STALE)
            ranks[stale] = self._ranks(ids[positions[stale]], ids[positions[stale + 1]])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        rule_indices = self._pairs.get_indexer(
            left_ids.astype(np.int64) << 32 | right_ids
        )
        return np.where(rule_indices < 0, _NO_RULE, rule_indices).astype(np.int32)


def sufficient_lookahead(rules: Sequence[tuple[bytes, bytes]]) -> int:
    """Return a byte count n such that appending text never changes a token followed by at least n bytes.

    Apply the rules in order to a text and to any extension of it. The two tokenizations agree up to a
    frontier, which starts at the end of the text. Each rule moves the frontier back at most once, by
    the length of its left token, and only if its right token immediately follows the frontier. A single
    pass can therefore track, for each token, how far the frontier may have moved while that token
    follows it. This refines the chain bound of Berglund and van der Merwe (2023).
    """
    max_shift: Counter[bytes] = Counter()
    for left, right in rules:
        max_shift[left] = max_shift[left + right] = max(
            max_shift[left], max_shift[right] + len(left)
        )
    return max(max_shift.values(), default=0)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
