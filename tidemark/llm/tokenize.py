"""Token ids of many texts with a tokenizer file, looking repeated words up instead of encoding them again."""

from __future__ import annotations

import re
import string

import numpy as np
from tokenizers import Tokenizer

# White space other than the space and the line feed (the White_Space property, and the separators 0x1C-0x1F).
OTHER_SPACE = re.compile(r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
CACHED_WORDS = 600_000
# Marks that never share a piece with a letter before them, as an apostrophe may.
ENDINGS = string.punctuation.replace("'", "")
# Letters before this one are letters in every version of Unicode in use.
LETTERS_END = "\u0530"
# A byte-level vocabulary is written in characters that can be seen; these bytes have others than in Latin-1.
UNSEEN = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class _Words(dict):
    """Ids of ``before + word``, encoded when first asked for; a word's ending is looked up apart from it."""

    def __init__(self, encode, before: str, endings: dict | None = None):
        self.encode, self.before, self.endings = encode, before, endings

    def __missing__(self, word: str) -> bytes:
        bare = word.rstrip(ENDINGS) if self.endings is not None else word
        if bare != word and bare[-1:].isalpha() and bare[-1] < LETTERS_END:
            ids = self[bare] + self.endings[word[len(bare) :]]
        else:
            ids = self.encode(self.before + word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer that never merges across a single space or line feed.

    Such a tokenizer starts a piece at each single space, so a text's ids are those of its words in turn.
    Texts with doubled or other white space, or a special token's text, are encoded as a whole.
    """

    def __init__(self, specification: str):
        self.tokenizer = Tokenizer.from_str(specification)
        self.bits = (self.tokenizer.get_vocab_size() - 1).bit_length()
        self.kind = np.dtype("<u2" if self.bits <= 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = "ByteLevel(add_prefix_space=False" in str(self.tokenizer.pre_tokenizer) and not self.tokenizer.normalizer
        self.model, rule = self.tokenizer.model, str(self.tokenizer.pre_tokenizer)
        if rule.startswith("ByteLevel(") and "use_regex=True" in rule:
            endings = _Words(self._whole, "")
            self.first, self.later = _Words(self._word, "", endings), _Words(self._word, " ", endings)
        else:
            self.first, self.later = _Words(self._whole, ""), _Words(self._whole, " ")
        self.line_feed = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word with or without a space before it; letters alone are one piece, so only merges are left to do."""
        letters = word.removeprefix(" ")
        if not letters.isalpha() or max(letters) >= LETTERS_END:
            return self._whole(word)
        piece = word.encode().decode("latin-1").translate(UNSEEN)
        return np.array([token.id for token in self.model.tokenize(piece)], self.kind).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as ``kind``."""
        doubled = "  " in text or "\n\n" in text or " \n" in text or "\n " in text
        if not self.by_word or doubled or OTHER_SPACE.search(text) or any(t in text for t in self.special):
            return self._whole(text)
        lines = []
        for line in text.split("\n"):
            words = line.split(" ")
            lines.append(self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:])))
        return self.line_feed.join(lines)
