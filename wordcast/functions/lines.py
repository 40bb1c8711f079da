"""Validation and parsing of delivered n-gram count lines.

A line is ``w1 w2 w3 TAB year TAB occurrences [TAB pages TAB books]``.  It
is valid for an alphabet ``L`` (a regex for one letter) when the whole line
matches: three words of one or more ``L`` letters joined by single spaces, a
tab, exactly four ASCII digits, a tab, one or more ASCII digits, and then any
characters except line terminators.  Nothing is trimmed or case-folded.

The count is the leading digit run of the third field, so ``007`` is 7,
``12.5`` is 12 and ``7abc`` is 7.  A count above 2^63-1 fails the job.

Each line is matched against the pattern of its alphabet once (``rlike`` with a
literal pattern, compiled once per task); the fields of valid lines are then
cut at the tabs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alphabets of the delivered corpora: Hebrew letters alef to tav
# (U+05D0 to U+05EA) and the ASCII Latin letters.
HEBREW = "[א-ת]"
ENGLISH = "[a-zA-Z]"

# One letter: a character class, a class escape, a dot or one literal char.
_ONE_CHARACTER = re.compile(
    r"""^(?:
        \[ (?: \\. | \[:?[^\]]*\] | [^\]\\] )+ \]     # [...] class
      | \\[pP] \{ [A-Za-z_=]+ \}                       # \p{...}
      | \\[wdsWDShHvV]                                 # class escapes
      | \\u[0-9a-fA-F]{4} | \\x\{[0-9a-fA-F]+\} | \\x[0-9a-fA-F]{2}
      | \\[^A-Za-z0-9]                                 # escaped literal
      | \.                                             # any letter
      | [^\\\[\](){}|*+?^$]                            # one literal char
    )$""",
    re.VERBOSE,
)


def check_letter_regex(letter: str) -> str:
    """Reject a letter setting that is not a pattern for exactly one character."""
    if not isinstance(letter, str) or not letter:
        raise ValueError(f"letter_regex must be a non-empty string, got {letter!r}")
    if not _ONE_CHARACTER.match(letter):
        raise ValueError(
            f"letter_regex {letter!r} is not a pattern for one character "
            "(use a class such as [a-zA-Z])")
    return letter


def line_pattern(letter: str) -> str:
    """Java regex matching a whole valid line.

    ``.`` in Java excludes exactly the line terminators \\n, \\r, U+0085,
    U+2028 and U+2029, and ``\\z`` is the true end of input (``$`` would
    admit a trailing newline).
    """
    word = f"(?:{check_letter_regex(letter)})+"
    return rf"\A{word} {word} {word}\t[0-9]{{4}}\t[0-9]+.*\z"


def is_valid_line(letter: str, line: Column | str = "line") -> Column:
    """True for a valid line, false otherwise (a null line is not valid)."""
    line = F.col(line) if isinstance(line, str) else line
    return F.coalesce(line.rlike(line_pattern(letter)), F.lit(False))


def _count(digits: Column) -> Column:
    parsed = digits.try_cast("bigint")
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("trigram count out of 64-bit range: "), digits)))


def _field(line: Column | str, i: int) -> Column:
    """Field ``i`` (from 1) of a tab-separated line."""
    line = F.col(line) if isinstance(line, str) else line
    return F.substring_index(F.substring_index(line, "\t", i), "\t", -1)


def trigram_of(line: Column | str = "line") -> Column:
    """The trigram of a valid line."""
    return _field(line, 1)


def year_of(line: Column | str = "line") -> Column:
    """The year of a valid line."""
    return _field(line, 2).cast("int")


def count_of(line: Column | str = "line") -> Column:
    """The count of a valid line as a 64-bit integer; overflow fails the job."""
    return _count(F.regexp_extract(_field(line, 3), "^[0-9]+", 0))


def _per_corpus(letters: Mapping[str, str], make, default: Column,
                corpus: Column | str = "corpus") -> Column:
    """CASE corpus WHEN c THEN make(letter of c) ... ELSE default END.

    ``letters`` comes from the corpus settings (one entry per configured
    corpus), so every pattern is a literal the JVM compiles once.
    """
    corpus = F.col(corpus) if isinstance(corpus, str) else corpus
    if not letters:
        return default
    expr = None
    for name, letter in sorted(letters.items()):
        cond = corpus == F.lit(name)
        expr = F.when(cond, make(letter)) if expr is None else expr.when(cond, make(letter))
    return expr.otherwise(default)


def is_valid_for_corpus(letters: Mapping[str, str], line: Column | str = "line",
                        corpus: Column | str = "corpus") -> Column:
    """Validity of each row under its own corpus's alphabet; rows of corpora
    without settings are not valid."""
    return _per_corpus(letters, lambda l: is_valid_line(l, line), F.lit(False), corpus)


def is_word_for_corpus(letters: Mapping[str, str], word: Column | str, corpus: Column | str = "corpus") -> Column:
    """True for one or more letters of the row's own corpus and nothing else."""
    word = F.col(word) if isinstance(word, str) else word
    return _per_corpus(letters, lambda l: F.coalesce(word.rlike(rf"\A(?:{check_letter_regex(l)})+\z"), F.lit(False)),
                       F.lit(False), corpus)


def half_of(record_id: Column | str = "record_id") -> Column:
    """Half 0 for keys whose truncated remainder mod 2 is 1 (odd non-negative
    keys), half 1 otherwise, so negative odd keys land in half 1."""
    record_id = F.col(record_id) if isinstance(record_id, str) else record_id
    return F.when(record_id % 2 == 1, F.lit(0)).otherwise(F.lit(1)).cast("int")
