"""Token ids from a byte-level tokenizer file of the tokenizers library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    to_list_array,
    flatten_to_bytes,
    to_binary_array,
    lengths_to_offsets,
)

_WORDS_PER_RUN = 1_000


class ByteLevelTokenizer:
    """Gives the library's ids, without special tokens and reading their strings as ordinary text.

    No byte-level token reaches across the space before a word, or from a letter to punctuation. So each distinct word
    of a slab is tokenized only once. The file is read here, and executors need no copy of it.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        parts = json.loads(self._definition)
        splitter = parts["pre_tokenizer"] or {}
        splits_at_spaces = splitter.get("type") == "ByteLevel" and splitter.get(
            "use_regex", True
        )
        if parts["normalizer"] or not splits_at_spaces or splitter["add_prefix_space"]:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves its text unchanged."
            )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """The token ids of each text."""
        data, text_offsets = flatten_to_bytes(texts)
        is_cut = _word_starts(data)
        is_cut[text_offsets] = is_cut[_find_punctuation_after_letters(data)] = True
        cuts = np.flatnonzero(is_cut)
        words = to_binary_array(data, cuts).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(cuts, text_offsets)]
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenize the words as running text, which is faster. One that lacks its leading space begins a new run."""
        data, offsets = flatten_to_bytes(words)
        breaks = ~_word_starts(data)[offsets]
        breaks[::_WORDS_PER_RUN] = True
        runs = to_binary_array(data, offsets[breaks]).cast(pa.string()).to_pylist()
        encodings = (
            self._library.encode_batch_fast([run], add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length of each token. A byte-level vocabulary spells each byte as one character."""
        return np.array(
            [
                len(self._library.id_to_token(i) or "")
                for i in range(self._library.get_vocab_size())
            ]
        )


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    """The positions of the full stops and commas that follow an ASCII letter in lower case."""
    marks = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    before = data[marks - 1]
    return marks[(before >= ord("a")) & (before <= ord("z"))]


def _word_starts(data: np.ndarray) -> np.ndarray:
    """For each position up to and including the end, whether it has a space that no more white space follows."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    after = data[spaces + 1]
    starts = np.zeros(len(data) + 1, bool)
    # Outside ASCII, white space begins with one of these four bytes.
    starts[spaces] = (after > ord(" ")) & ~np.isin(after, [0xC2, 0xE1, 0xE2, 0xE3])
    return starts
