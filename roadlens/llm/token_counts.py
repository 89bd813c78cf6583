"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

The transducer reads a word symbol by symbol. Each transition carries the number of
tokens that the symbol adds to the encoding of what was read (it can be negative, when
a merge reaches back). States and transitions are compiled when a text first needs them.

White space resets the transducer. The effect of a block of text on the state it is
entered with is therefore a small map: what the block adds to the open word, the tokens
of the words inside, and the word it leaves open. Such maps compose associatively, so
the blocks of a long text are summarised independently and combined pairwise.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .encoding import PIECE, LatinWords

#: Compiled transitions and counted words that a Python process keeps at a time.
KEPT_TRANSITIONS, KEPT_WORDS = 400_000, 500_000
#: Characters in a block.
BLOCK = 1 << 16
_WORD = re.compile(r"[^ \t\n\r]+")
_SEPARATOR_CONTROL = re.compile("[\x1c-\x1f]")


#: A place at which the token that covers the current position may have begun: the symbols read since then, a beginning
#: of some token; the token that ends there, empty at the start of a word; the tokens up to there less those up to here.
_Start = tuple[str, str, int]


class _State(dict):
    """Transitions by symbol: (tokens added, next state)."""

    def __init__(self, transducer: BpeTransducer, starts: tuple[_Start, ...]):
        super().__init__()
        self.transducer, self.starts = transducer, starts

    def __missing__(self, symbol: str) -> tuple[int, _State]:
        step = self[symbol] = self.transducer.compile(self.starts, symbol)
        return step


class BpeTransducer:
    """Counts the tokens of pre-tokenized words under ranked merges."""

    def __init__(self, vocabulary: set[str], merges: list[tuple[str, str]], word_end: str):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens, self.word_end = vocabulary, word_end
        self.beginnings = {t[:i] for t in vocabulary for i in range(1, len(t) + 1)}
        self.parts = {a + b: (i, a, b) for i, (a, b) in reversed(list(enumerate(merges)))}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple[_Start, ...], _State] = {}
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.compiled = 0
        self.initial = _State(self, (("", "", 0),))

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank, leftmost first."""
        while len(symbols) > 1:
            rank, i = min((self.rank.get(pair, len(self.rank)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.rank):
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]
        return symbols

    def symbols(self, text: str) -> list[str]:
        """Characters, the last one together with the mark of a word's end if there is one."""
        if self.word_end and text.endswith(self.word_end):
            text = text[: -len(self.word_end)]
            return [*text[:-1], text[-1] + self.word_end]
        return list(text)

    def edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one end of a token while it is merged, each with the rank of the merge that takes it in.

        ``side`` is 1 for the beginning, 2 for the end. Empty if its symbols don't merge into this token.
        """
        if (known := self.edges.get((token, side))) is None:
            known, piece, until = [], token, float("inf")
            if self.merged(self.symbols(token)) == [token]:
                known.append((piece, until))
                while found := self.parts.get(piece):
                    until, piece = found[0], found[side]
                    known.append((piece, until))
            self.edges[token, side] = known
        return known

    def can_follow(self, before: str, token: str) -> bool:
        """Whether two tokens stay apart when their symbols are encoded together.

        They don't if, while both are merged, a pair across their border comes first. Of equal ranks the leftmost goes first.
        """
        if (known := self.adjacent.get((before, token))) is None:
            right = self.edge(token, 1)
            known = bool(right) and all(
                (rank := self.rank.get((a, b))) is None or rank >= a_until or rank > b_until for a, a_until in (self.edge(before, 2) if before else ()) for b, b_until in right
            )
            self.adjacent[before, token] = known
        return known

    def compile(self, starts: tuple[_Start, ...], symbol: str) -> tuple[int, _State]:
        grown = [(read + symbol, before, tokens) for read, before, tokens in starts if read + symbol in self.beginnings]
        last, added = next((read, tokens + 1) for read, before, tokens in grown if read in self.tokens and self.can_follow(before, read))
        after = (*((read, before, tokens - added) for read, before, tokens in grown), ("", last, 0))
        if (state := self.states.get(after)) is None:
            state = self.states[after] = _State(self, after)
        self.compiled += 1
        return added, state

    def count(self, word: str) -> int:
        if self.compiled > KEPT_TRANSITIONS:
            self.clear()
        state, total = self.initial, 0
        for symbol in word[:-1]:
            added, state = state[symbol]
            total += added
        return total + state[word[-1] + self.word_end][0]


class BlockMap(NamedTuple):
    """What a block of text does to the word that is open where it begins."""

    head: str  # ends that word, or continues it if the block has no white space
    tokens: int | None  # of the words inside; None: the block has no white space
    tail: str  # the word that the block leaves open


class _WordCounts(dict):
    """Tokens by word, counted when a word is first met."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        tokens = self.counter.word(word)
        if len(word) <= 48:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


class TokenCounter:
    """Counts tokens as the tokenizers library does, for BPE tokenizers that drop white space."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        spec = json.loads(self.tokenizer.to_str())
        model = spec["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain BPE tokenizers can be compiled")
        special = [t["content"] for t in spec["added_tokens"]]
        if any(t["normalized"] or t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must be matched as they are written")
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.transducer = BpeTransducer(set(model["vocab"]) - set(special), merges, model.get("end_of_word_suffix") or "")
        self.latin, self.words = LatinWords(self.tokenizer), _WordCounts(self)
        if self._run(" \n"):
            raise ValueError("white space must make no tokens")

    def _run(self, text: str) -> int:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return sum(self.transducer.count(w) for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if w)

    def word(self, word: str) -> int:
        """Tokens of a run of text without white space."""
        if form := self.latin.form(word):
            return self.transducer.count(form)
        pieces = PIECE.findall(word)
        if len(pieces) > 1:  # letters and the marks after them
            return sum(map(self.words.__getitem__, pieces))
        parts = self.special.split(word)
        return len(parts) - 1 + sum(map(self._run, filter(None, parts)))

    def block_map(self, block: str) -> BlockMap:
        words = _WORD.findall(block) if _SEPARATOR_CONTROL.search(block) else block.split()
        if len(words) == 1 and len(words[0]) == len(block):
            return BlockMap(block, None, "")
        head = words.pop(0) if words and block.startswith(words[0]) else ""
        tail = words.pop() if words and block.endswith(words[-1]) else ""
        return BlockMap(head, sum(map(self.words.__getitem__, words)), tail)

    def compose(self, a: BlockMap, b: BlockMap) -> BlockMap:
        if a.tokens is None:
            return b._replace(head=a.head + b.head)
        if b.tokens is None:
            return a._replace(tail=a.tail + b.head)
        between = a.tail + b.head
        return BlockMap(a.head, a.tokens + b.tokens + (self.words[between] if between else 0), b.tail)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        maps = [self.block_map(text[i : i + BLOCK]) for i in range(0, len(text), BLOCK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return (whole.tokens or 0) + sum(self.words[w] for w in (whole.head, whole.tail) if w)


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A NULL or empty text has zero bytes and tokens. NULL and repeated ids are kept as
    they are. Other columns are not read. The file must exist on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for batch in batches:
            tokens = [counter.count(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    read = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return read.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)
