"""Token ids of whole texts, with the ids of frequent pieces kept.

Byte-level and word-level BPE never join characters across a change from text to white
space, nor from a letter to an ASCII mark, so a text can be cut there and the ids of each
piece kept for the next time. Pieces of Latin letters only go straight to the BPE model:
what the steps before it make of each letter is found out once.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: White space with the letters and digits that follow it up to an ASCII mark, or else with all that follows.
PIECE = re.compile(r"\s*+[^\W_]++(?=[\x00-\x7f]|\Z)|\s*\S+|\s+")
#: Separators on which this module and the tokenizer might disagree.
_UNUSUAL_SPACE = re.compile(r"[^\S \t\n\r]")
_LATIN_LETTER = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]")
#: Pieces kept at a time, and the longest that is kept.
KEPT_PIECES, KEPT_LENGTH = 700_000, 48


class LatinWords:
    """Words of Latin letters in the form in which the BPE model reads them."""

    def __init__(self, tokenizer: Tokenizer):
        def prepared(text: str) -> list[str]:
            text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

        forms = {c: prepared(c) for c in map(chr, range(0x250)) if _LATIN_LETTER.fullmatch(c)}
        forms = {c: form[0] for c, form in forms.items() if len(form) == 1}
        letters = "".join(forms)
        whole, spaced = prepared(letters), prepared(" " + letters)
        # Only if letters are written alike whatever stands beside them, and no added token is such a word.
        regular = whole == ["".join(forms.values())] and len(spaced) == 1 and spaced[0].endswith(whole[0])
        self.word = re.compile(f"[{letters}]+" if regular else r"(?!)")
        if any(self.word.fullmatch(t.content.strip()) for t in tokenizer.get_added_tokens_decoder().values()):
            self.word = re.compile(r"(?!)")
        self.forms, self.space = str.maketrans(forms), spaced[0].removesuffix(whole[0])

    def form(self, piece: str) -> str | None:
        """What the model reads for a word, with or without a space before it; None for any other piece."""
        word = piece[1:] if piece[:1] == " " else piece
        if not self.word.fullmatch(word):
            return None
        return (self.space if word is not piece else "") + word.translate(self.forms)


class _PieceIds(dict):
    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.words, self.model = tokenizer, LatinWords(tokenizer), tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        if (form := self.words.form(piece)) is not None:
            ids = array("I", [t.id for t in self.model.tokenize(form)]).tobytes()
        elif len(parts := PIECE.findall(piece)) > 1:  # a word with the marks after it
            ids = b"".join(map(self.__getitem__, parts))
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without added special tokens.

    ``cut`` may be left on for tokenizers that split at white space before they merge,
    as BPE with a byte-level or word pattern does; others need ``cut=False``.
    """

    def __init__(self, tokenizer_file: str, cut: bool = True):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._ids = _PieceIds(tokenizer)
        self._cut = cut
        # White space that leaves no tokens need not be part of a piece.
        self._pieces = PIECE.findall if tokenizer.encode(" \t\n\r", add_special_tokens=False).ids else str.split
        self.largest_id = max(tokenizer.get_vocab(with_added_tokens=True).values(), default=0)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self._cut or _UNUSUAL_SPACE.search(text):
            return array("I", self._ids.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self._ids.__getitem__, self._pieces(text)))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str, cut: bool = True) -> TextEncoder:
    """The encoder of this Python process; its kept pieces serve all tasks that run here."""
    return TextEncoder(tokenizer_file, cut)
