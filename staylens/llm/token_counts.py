"""Token counts of texts under a piece model, without making the tokens.

A text starts as single characters. The neighbours whose union is the best piece are
joined, again and again, with the open pairs on a heap and the characters in a linked
list. Each join takes one symbol away, so the count is the number of characters less
the number of joins; a character that the model does not know counts as its bytes.

No piece reaches over the start of a run of spaces, nor holds Latin letters beside other
characters, so texts fall apart there. Each task works out a part that comes again only
once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.pairs import join_pairs

# How the model writes a space.
SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD = re.compile(f" *(?:[{LETTERS}]+|[^ {LETTERS}]+)| +")
WORD_END = re.compile("[^ ](?= )")
# Characters of a text split at once, and words that a task keeps at hand.
PART_CHARS = 1 << 20
MOST_REMEMBERED = 500_000


def read_pieces(path: str) -> dict[str, int]:
    """Pieces of a model file and their turn: of two pairs, the one with the lower turn is
    joined first.

    The model must take texts as they are, but for a space put before them.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE}{SPACE}x{SPACE}":
        raise ValueError(f"{path} changes texts before it splits them, which is not supported")
    plain = [i for i in range(model.vocab_size()) if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i))]
    scores = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in plain}
    if any(len(WORD.findall(piece)) > 1 for piece in scores):
        raise ValueError(f"{path} has pieces that span words, which is not supported")
    turns = {score: turn for turn, score in enumerate(sorted(set(scores.values()), reverse=True))}
    return {piece: turns[score] for piece, score in scores.items()}


def count_pieces(word: str, pieces: dict[str, int]) -> int:
    """Tokens of one word."""
    after, joins = join_pairs(word, pieces)
    if pieces.keys() >= set(word):
        return len(word) - joins
    return len(word) - joins + sum(len(c.encode()) - 1 for i, c in enumerate(word) if after[i] == i + 1 and c not in pieces)


class WordCounts(dict):
    """Tokens of each word asked for so far."""

    def __init__(self, pieces: dict[str, int]):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> int:
        self[word] = count = count_pieces(word, self.pieces)
        return count


def parts(text: str) -> Iterator[str]:
    """``text`` in parts of about a million characters, cut where a word ends."""
    start = 0
    while len(text) - start > PART_CHARS and (end := WORD_END.search(text, start + PART_CHARS)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


def count_tokens(documents: DataFrame, pieces: dict[str, int], text_column: str = "text") -> DataFrame:
    """``documents`` with ``n_tokens``, which replaces a column of that name.

    Every row is counted by itself, whatever its id. Null and empty texts have no
    tokens, and strings that look like special tokens count as plain text. Texts of any
    length are counted whole; one word without spaces takes memory for all of its
    characters.
    """
    rows = documents.drop("n_tokens")
    at = rows.columns.index(text_column)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCounts(pieces)
        for batch in batches:
            totals = []
            for text in batch.column(at):
                text = text.as_py()
                totals.append(sum(sum(map(known.__getitem__, WORD.findall(part))) for part in parts(" " + text.replace(SPACE, " "))) if text else 0)
                if len(known) > MOST_REMEMBERED:
                    known.clear()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())], names=[*batch.schema.names, "n_tokens"])

    return rows.mapInArrow(count, rows.withColumn("n_tokens", F.lit(0).cast("long")).schema)
