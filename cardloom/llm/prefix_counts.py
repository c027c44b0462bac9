"""Count the tokens in every prefix of a text by dynamic programming over its characters.

A sequence of pieces is the byte-pair encoding of its text if and only if every adjacent pair is
the encoding of its own text (van Antwerpen and Neubeck, 2024). So exactly one of the pieces that
end a prefix is compatible with the last piece of the preceding prefix, and the token count is that
prefix's count plus the piece's. The tokenizer only encodes single pieces and pairs, never a full
text.
"""

import re
from array import array
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# Per-task size limit, applied separately to the word and piece caches. Does not affect results.
MAX_CACHE_ENTRIES = 600_000

_MAX_CACHED_WORD_CHARS = 48
# Words that share a prefix of this many characters resume from the same cached state.
_HEAD_CHARS = 5
_CHUNK_CHARS = 4096
_SPACE_MARKER = "▁"
# Text that any normalization or whitespace trimming would change.
_PROBE_TEXT = "  A\tﬁ  é \n "


class _BoundedCache(dict):
    """Memoize a function. Caches that share a ``log`` are all cleared when it reaches ``limit``."""

    __slots__ = ("compute", "log", "limit")

    def __init__(self, compute: Callable, log: list, limit: int):
        self.compute = compute
        self.log = log
        self.limit = limit

    def __missing__(self, key: str):
        if len(self.log) >= self.limit:
            while self.log:
                self.log.pop().clear()
        value = self[key] = self.compute(key)
        self.log.append(self)
        return value


# Current transitions, last pieces and token counts of recent prefixes, and all count deltas.
_State = tuple[_BoundedCache, list[str], list[int], bytes]


class PrefixCounter:
    """Prefix token counter for SentencePiece BPE models with byte fallback and no normalization."""

    def __init__(self, model: bytes, max_cache_entries: int = MAX_CACHE_ENTRIES):
        tokenizer = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(tokenizer.get_piece_size()))
        vocab = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in tokenizer.id_to_piece(piece_ids)
        ]
        if (
            tokenizer.normalize(_PROBE_TEXT)
            != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARKER)
            or "<0xFF>" not in vocab
            or any(re.search("[^ ] ", piece) for piece in vocab)
        ):
            raise ValueError(
                "the model must keep text as it is, fall back on bytes and part words"
            )
        # A newline separates the input from the dummy prefix space that the model prepends.
        num_prefix_tokens = len(tokenizer.encode("\n"))
        self._encode = lambda text: tokenizer.encode("\n" + text)[num_prefix_tokens:]
        self._ids = {
            piece: [n] for n, piece in enumerate(vocab) if self._encode(piece) == [n]
        }
        self._openings = {
            piece[:n] for piece in self._ids for n in range(1, len(piece) + 1)
        }
        self._reach = max(map(len, self._ids))

        make_cache = partial(_BoundedCache, log=[], limit=max_cache_entries)
        self._moves = make_cache(lambda suffix: make_cache(partial(self._move, suffix)))
        self._may_follow = make_cache(
            lambda piece: make_cache(partial(self._follows, piece))
        )
        self._heads = make_cache(
            partial(self._extend, (self._moves[""], [""], [0], b""))
        )
        self._known_words = _BoundedCache(self._word_steps, [], max_cache_entries)

    def tables(self, texts: pa.Array) -> pa.ListArray:
        """Return the token count of each prefix of each text, from 0 code points to full length."""
        words, lengths = _pretokenize(texts)
        vocab_deltas = [
            (
                self._known_words[word]
                if len(word) <= _MAX_CACHED_WORD_CHARS
                else self._word_steps(word)
            )
            for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        word_deltas = pa.array(vocab_deltas, pa.large_binary()).take(words.indices)
        deltas = np.frombuffer(word_deltas.buffers()[2], np.int16, offsets[-1])
        counts = np.cumsum(deltas, dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], lengths)
        # The prepended space represents the empty prefix, which encodes to zero tokens.
        counts[starts] = 0
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), counts)

    def _ids_of(self, piece: str) -> list[int]:
        return self._ids.get(piece) or self._encode(piece)

    def _follows(self, piece: str, prev_piece: str) -> bool:
        return self._encode(prev_piece + piece) == self._ids_of(
            prev_piece
        ) + self._ids_of(piece)

    def _move(
        self, suffix: str, char: str
    ) -> tuple[_BoundedCache, list[tuple[str, int, int, _BoundedCache]]]:
        """Return the transitions after ``char`` and the candidate pieces it ends, longest first.

        ``suffix`` is the longest suffix that could still extend to a piece. Each candidate holds
        the piece, its negated length, its token count and a cache of which pieces it may follow.
        An out-of-vocabulary character costs one token per byte.
        """
        suffixes = (suffix[n:] + char for n in range(len(suffix)))
        partial_matches = [s for s in suffixes if s in self._openings] + [char]
        pieces = [s for s in partial_matches if s in self._ids or s == char]
        candidates = [
            (p, -len(p), len(self._ids_of(p)), self._may_follow[p]) for p in pieces
        ]
        return self._moves[partial_matches[0]], candidates

    def _word_steps(self, word: str) -> bytes:
        """Return each character's token count delta, which can be negative when pieces merge."""
        return self._extend(self._heads[word[:_HEAD_CHARS]], word[_HEAD_CHARS:])[-1]

    def _extend(self, state: _State, chars: str) -> _State:
        transitions, last_pieces, counts, deltas = state
        deltas = array("h", deltas)
        for start in range(0, len(chars), _CHUNK_CHARS):
            last_pieces = last_pieces[-self._reach :]
            counts = counts[-self._reach :]
            for char in chars[start : start + _CHUNK_CHARS]:
                transitions, candidates = transitions[char]
                for piece, prev_idx, num_tokens, may_follow in candidates:
                    if may_follow[last_pieces[prev_idx]]:
                        break
                else:
                    raise ValueError("the model does not encode by merging pairs")
                count = counts[prev_idx] + num_tokens
                deltas.append(count - counts[-1])
                counts.append(count)
                last_pieces.append(piece)
        return transitions, last_pieces, counts, deltas.tobytes()


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, list[int]]:
    """Prepend a space to each text and split it at boundaries that no piece can cross.

    Return the dictionary-encoded words and the length of each padded text.
    """
    padded_texts = [
        " " + text.replace(_SPACE_MARKER, " ") for text in texts.to_pylist()
    ]
    _, offsets, data = pa.array(padded_texts, pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(padded_texts) + 1)
    is_space = np.frombuffer(data, np.uint8, offsets[-1]) == ord(" ")
    is_boundary = np.concatenate([[True], is_space[1:] > is_space[:-1], [True]])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words.dictionary_encode(), list(map(len, padded_texts))
