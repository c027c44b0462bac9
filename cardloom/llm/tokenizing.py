"""Encode texts as token ids using the ``tokenizers`` library."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from cardloom.llm.arrays import expand_ranges

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 600_000

_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 256
# Used to detect whether whitespace or context affects a word's token ids.
_PROBE_TEXT = (
    "  It's a  Probe:\tone\r\ntwo\x0b3.14\x0c(ΟΔΟΣ) a é ́x 'll  ...\n\n a ... end "
)


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("set TOKENIZER_DIR to the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus are repeats. A tokenizer that discards whitespace gives a word the same
    ids in any context, so each word is tokenized once and then served from a bounded cache. Other
    tokenizers fall back to encoding the full texts.
    """

    def __init__(self, definition: str, memo_words: int = MAX_CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[bytes, bytes] = {}
        self._memo_words = memo_words
        text_ids, *word_ids = self._ask([_PROBE_TEXT, *_PROBE_TEXT.split()])
        added_tokens = (
            token["content"] for token in json.loads(definition)["added_tokens"]
        )
        self._by_word = text_ids == sum(word_ids, []) and all(
            s.split() == [s] for s in added_tokens
        )
        if self._by_word:
            # Words never contain a newline, so it can delimit the words in a batch.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._break = self._tokenizer.token_to_id("\n")

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``eos_id`` after each text, and the count per text."""
        if not self._by_word:
            ids_per_text = [[*ids, eos_id] for ids in self._ask(texts.to_pylist())]
            return np.concatenate(ids_per_text).astype(np.uint32), np.array(
                [len(ids) for ids in ids_per_text]
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded_words = self._word_ids(
            words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        lengths = (
            np.fromiter(map(len, encoded_words), np.int64, len(encoded_words)) // 4
        )
        word_indices = words.indices.to_numpy()
        positions = expand_ranges(
            (np.cumsum(lengths) - lengths)[word_indices], lengths[word_indices]
        )
        ends = np.concatenate([[0], np.cumsum(lengths[word_indices])])[
            word_lists.offsets.to_numpy()[1:]
        ]
        ids = np.insert(
            np.frombuffer(b"".join(encoded_words), np.uint32)[positions], ends, eos_id
        )
        return ids, np.diff(ends, prepend=0) + 1

    def _ask(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _word_ids(self, words: np.ndarray) -> list[bytes]:
        encoded_words = list(map(self._memo.get, words))
        cache_misses = [i for i, ids in enumerate(encoded_words) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            ids = np.array(
                self._ask([b"\n".join([*words[batch_indices], b""]).decode()])[0],
                np.uint32,
            )
            id_bytes, start = ids.tobytes(), 0
            ends = (4 * np.flatnonzero(ids == self._break)).tolist()
            for i, end in zip(batch_indices, ends, strict=True):
                encoded_words[i], start = id_bytes[start:end], end + 4
                if (
                    len(self._memo) < self._memo_words
                    and len(words[i]) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._memo[words[i]] = encoded_words[i]
        return encoded_words
