"""Token ids of whole texts, encoded word by word with a cache."""

from __future__ import annotations

import os
import re

import numpy as np


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


_LOWER = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
_MARKS = ".,;:!?"
#: A word of Latin letters, perhaps with punctuation behind it.
_PLAIN = re.compile(f"([{_LOWER}{_UPPER}]+)([{_MARKS}]*)")


class TokenCache:
    """Text between blanks → its token ids as little-endian uint32 bytes.

    For tokenizers that drop white space and never join words across it, so
    that a text's ids are those of its words in turn.  Where the tokenizer also
    ignores case and parts letters from punctuation, a word that is known in
    one such form is known in all.  The cache is emptied when it holds
    ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        self.known: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.limit = limit
        special = self.tokenizer.get_added_tokens_decoder()
        # A special token marks where one word ends when many are encoded as one text.
        self.mark = max(special, default=None)
        self.between = str(special[self.mark].content) if special else None
        self.digit = self._plain_mark()
        # Plain words need no normaliser and no pattern to part them.
        self.quick = Tokenizer.from_file(path)
        self.quick.normalizer = None
        self.quick.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        sample = " 0 ".join([_LOWER, *_LOWER])
        if self.quick.encode(sample, add_special_tokens=False).ids != self.tokenizer.encode(sample, add_special_tokens=False).ids:
            self.quick = self.tokenizer

    def _plain_mark(self) -> int | None:
        """The id of ``0``, which can stand between plain words; None if these need their case or punctuation."""
        normal, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        digit = self.tokenizer.encode("0", add_special_tokens=False).ids
        if normal is None or parts is None or len(digit) != 1:
            return None
        lowered = normal.normalize_str(_LOWER + _UPPER) == _LOWER + _UPPER.lower()
        spans = [[span for _, span in parts.pre_tokenize_str(_LOWER + mark)] for mark in _MARKS]
        parted = all(found == [(0, len(_LOWER)), (len(_LOWER), len(_LOWER) + 1)] for found in spans)
        return digit[0] if lowered and parted else None

    def learn(self, words: list[str]) -> None:
        if self.digit is None:
            return self._learn_any(words)
        plain, other, known = [], [], self.known
        for word in words:
            if found := _PLAIN.fullmatch(word):
                plain.append((word, found[1].lower(), found[2]))
            else:
                other.append(word)
        other += {marks for _, _, marks in plain if marks}.difference(known, other)
        self._learn_any(other)
        self._learn_plain(list({letters for _, letters, _ in plain}.difference(known)))
        for word, letters, marks in plain:
            if word != letters:
                known[word] = known[letters] + known[marks] if marks else known[letters]

    def _learn_plain(self, words: list[str]) -> None:
        """Learn words of small letters.  The tokenizer is fastest with short texts."""
        texts = [" 0 ".join([*words[i : i + 100], ""]) for i in range(0, len(words), 100)]
        found = self.quick.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array([i for text in found for i in text.ids], "<u4")
        ends, data = (4 * np.flatnonzero(ids == self.digit)).tolist(), ids.tobytes()
        starts = [0, *(end + 4 for end in ends[:-1])]
        self.known.update((word, data[a:b]) for word, a, b in zip(words, starts, ends, strict=True))

    def _learn_any(self, words: list[str]) -> None:
        for start in range(0, len(words), 20_000):
            part = words[start : start + 20_000]
            if self.between is None or any(self.between in word for word in part):
                encoded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
                self.known.update((word, np.array(found.ids, "<u4").tobytes()) for word, found in zip(part, encoded))
                continue
            text = self.between.join(["", *part, ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            marks = (4 * np.flatnonzero(ids == self.mark)).tolist()
            data = ids.tobytes()
            self.known.update((word, data[a + 4 : b]) for word, a, b in zip(part, marks[:-1], marks[1:], strict=False))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; none for a null or empty one."""
        coded: list[bytes] = []
        for start in range(0, len(texts), 256):
            parts = [(text or "").replace("\n", " ").split(" ") for text in texts[start : start + 256]]
            if len(self.known) > self.limit:
                self.known.clear()
            if new := set().union(*parts).difference(self.known):
                self.learn(list(new))
            coded += [b"".join(map(self.known.__getitem__, words)) for words in parts]
        return coded


_caches: dict[str, TokenCache] = {}


def token_cache(path: str) -> TokenCache:
    """This worker's cache for the tokenizer file, kept from task to task."""
    if path not in _caches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _caches[path] = TokenCache(path)
    return _caches[path]
