"""Token counts of texts, without tokenizing words that are known to be one token.

A tokenizer that drops white space gives a text as many tokens as its words have together.  So each
distinct word is counted once per task, and the many that stand in the vocabulary aren't merged at all.
"""

from __future__ import annotations

import json
import os
import re
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters of a text that are split at once, and pieces that a task remembers.
MOST_CHARACTERS = 1 << 20
MOST_PIECES = 1 << 18
LONGEST_REMEMBERED = 64

WHITE = " \t-\r"
WORD = re.compile(f"[^{WHITE}]+")
#: Outside of printable ASCII, what is a letter, a digit or white space is left to the tokenizer.
UNUSUAL = re.compile(f"[^{WHITE}!-~]")


class Costs(dict):
    """Tokens of each piece of text; one that isn't known yet is merged by the tokenizer."""

    def __init__(self, whole: list[str], tokenizer):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> int:
        cost = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = cost
        return cost


def split_pattern(definition: dict) -> str:
    """The pattern whose matches the tokenizer merges one by one, none of which may hold white space."""
    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    if steps[0].get("type") != "Split" or not steps[0]["invert"] or steps[0]["behavior"] != "Removed" \
            or re.search(steps[0]["pattern"]["Regex"].replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), " \t\n\v\f\r"):
        raise ValueError("only tokenizers that drop white space are supported")
    return steps[0]["pattern"]["Regex"]


def vocabulary_texts(definition: dict) -> list[str]:
    """The text of every token that ends a word.

    Vocabularies write a byte that isn't printable in Latin-1 as a character from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    written = {chr(byte): byte for byte in printable}
    written |= {chr(256 + n): byte for n, byte in enumerate(sorted(set(range(256)) - set(printable)))}
    end = definition["model"]["end_of_word_suffix"] or ""
    tokens = [token.removesuffix(end) for token in definition["model"]["vocab"] if token.endswith(end)]
    return [bytes(map(written.__getitem__, token)).decode("utf-8", "ignore") for token in tokens]


def whole_tokens(tokenizer, definition: dict) -> list[str]:
    """Those texts of the vocabulary that the tokenizer gives back as one token when they stand alone."""
    texts = sorted(set(vocabulary_texts(definition)))
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [text for text, encoding in zip(texts, found, strict=True) if len(encoding.ids) == 1]


def slices(text: str, most: int = MOST_CHARACTERS):
    """Successive parts of about ``most`` characters that end before white space, so no word is cut."""
    first = 0
    while len(text) - first > most:
        gap = re.compile(f"[{WHITE}]").search(text, first + most)
        if not gap:
            break
        yield text[first:gap.start()]
        first = gap.start()
    yield text[first:] if first else text


def count_tokens(documents: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of tokens the tokenizer in ``tokenizer_file`` gives each whole text.

    The file is one of the ``tokenizers`` library, for a tokenizer that drops white space; it is read here
    and sent to the tasks.  Counts are those of the library without begin and end tokens.  Special tokens
    written out in a text count one each.  A null or empty text has 0.

    Long texts are split in parts of about 2^20 characters, so memory is bounded but for a single word
    of that length.  A column ``n_tokens`` is replaced; all others pass through.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        source = file.read()
    definition = json.loads(source)
    pattern = split_pattern(definition)
    tokenizer = Tokenizer.from_str(source)
    lower = tokenizer.encode("A", add_special_tokens=False).ids == tokenizer.encode("a", add_special_tokens=False).ids
    special = "|".join(re.escape(t["content"]) for t in sorted(definition["added_tokens"], key=lambda t: -len(t["content"])))
    shared = documents.sparkSession.sparkContext.broadcast((source, whole_tokens(tokenizer, definition)))
    documents = documents.drop("n_tokens")
    columns = documents.columns

    def count(batches):
        import regex

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        source, whole = shared.value
        tokenizer = Tokenizer.from_str(source)
        pieces, specials = regex.compile(pattern), re.compile(special or "(?!)")
        costs = Costs(whole, tokenizer)

        def tokens(text: str) -> int:
            text, total = specials.subn(" ", text)
            if UNUSUAL.search(text):
                words = WORD.findall(text)
                total += sum(map(costs.__getitem__, filter(UNUSUAL.search, words)))
                text = " ".join(filterfalse(UNUSUAL.search, words))
            return total + sum(map(costs.__getitem__, pieces.findall(text.lower() if lower else text)))

        for batch in batches:
            counts = []
            for text in batch.column(text_column):
                counts.append(sum(map(tokens, slices(text.as_py() or ""))))
                if len(costs) > MOST_PIECES:
                    costs = Costs(whole, tokenizer)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(counts, pa.int64())], [*columns, "n_tokens"])

    return documents.mapInArrow(count, T.StructType([*documents.schema.fields, T.StructField("n_tokens", T.LongType())]))
