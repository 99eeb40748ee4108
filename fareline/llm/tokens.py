"""Token ids of whole texts from a tokenizer file, encoded word by word with
each worker keeping the ids of the words it has met.

Only for tokenizers that never join characters across a space or a line break,
such as BPE over words that drops white space; `splits_at_spaces` tells.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_WORDS = 600_000
CLOSING = ".,;:!?"
#: Texts encoded together, which share the work for new words.
TOGETHER_BYTES = 1 << 20
#: Below are the Latin, Greek and Cyrillic letters.
SETTLED_LETTERS = "\u0530"


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. The first words met,
    among them the frequent ones, are kept up to a bounded number; others are
    encoded again where they recur."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        if not splits_at_spaces(definition):
            raise ValueError("this tokenizer joins characters across spaces; its texts can't be encoded word by word")
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._special = [token["content"] for token in json.loads(definition).get("added_tokens", [])]
        self._limit = cached_words
        self._known: dict[str, bytes] = {}
        steps = _steps(definition, "normalizer")
        self._lowers = "Lowercase" in steps and "NFC" in steps
        self._letters = _letter_table() if self._lowers and "ByteLevel" in _steps(definition, "pre_tokenizer") else None

    def encode(self, texts: list[str]) -> list[bytes]:
        known, words, ends = self._known, [], []
        for text in texts:
            words += self._lowered(text).replace("\n", " ").split(" ")
            ends.append(len(words))
        ids = list(map(known.get, words))
        missing = [k for k, found in enumerate(ids) if found is None]
        if missing:
            new = {words[k] for k in missing}
            # a closing mark after a letter is a token of its own
            closed = {word: bare for word in new if word[-1:] in CLOSING and (bare := word.rstrip(CLOSING)) and bare[-1].lower().isalpha()}
            alone = new.difference(closed).union(closed.values(), (word[len(bare) :] for word, bare in closed.items())).difference(known)
            self._encode_words(alone)
            known.update((word, known[bare] + known[word[len(bare) :]]) for word, bare in closed.items())
            for k in missing:
                ids[k] = known[words[k]]
            if len(known) > self._limit:
                for word in new | alone:
                    del known[word]
        return [b"".join(ids[start:end]) for start, end in zip([0, *ends], ends, strict=False)]

    def _lowered(self, text: str) -> str:
        """The text in lower case where the tokenizer would make the same of it."""
        lower = text.lower()
        if any(token in lower for token in self._special):
            return text
        same = self._lowers and "\u03a3" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
        return lower if same else text

    def _encode_words(self, words: set[str]) -> None:
        """Plain lower-case words go straight to the tokenizer's model, all
        others through its normalisation and splitting."""
        plain = {w for w in words if w.isalpha() and max(w) < SETTLED_LETTERS and w == w.lower() and unicodedata.is_normalized("NFC", w)} if self._letters else set()
        tokenize = self._tokenizer.model.tokenize
        self._known.update((w, array("I", [t.id for t in tokenize(w.encode().decode("latin-1").translate(self._letters))]).tobytes()) for w in plain)
        others = list(words - plain)
        encodings = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self._known.update((word, array("I", encoding.ids).tobytes()) for word, encoding in zip(others, encodings, strict=True))


def _letter_table() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: the
    printable ones for themselves, the others from U+0100 on in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(0x100 + place) for place, byte in enumerate(others)}


def _steps(definition: str, part: str) -> list[str]:
    """The kinds of the steps of a tokenizer's normaliser or pre-tokenizer."""
    whole = json.loads(definition).get(part) or {}
    return [step["type"] for step in whole.get(f"{part}s", whole.get("pretokenizers", [whole])) if step]


def splits_at_spaces(definition: str) -> bool:
    """Whether the definition drops white space between words, so that the ids
    of a text are those of its words in order."""
    split = json.loads(definition).get("pre_tokenizer") or {}
    steps = split.get("pretokenizers", [split])
    return any(s.get("type") in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer") or s.get("behavior") == "Removed" for s in steps)


@lru_cache(maxsize=2)
def encoder(definition: str, cached_words: int = CACHED_WORDS) -> WordEncoder:
    """This worker's encoder of a tokenizer definition."""
    return WordEncoder(definition, cached_words)
