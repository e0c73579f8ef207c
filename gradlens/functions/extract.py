"""Fields that survey entries mention in free text, as Column expressions.

Each rule is a list of words, or a label with the range of numbers that may stand beside it. Words
count only as whole words and in any case; of several matches the first one counts. Results are
text, '' when nothing is found, and null text counts as ''.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import collapse_ws, strip_ws

SEASONS = ["Fall", "Spring", "Summer", "Winter"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]
# Parts of words count here: "another" mentions "other".
CITIZENSHIP = {"International": ["international"],
               "American": ["american", "u.s.", "us citizen", "domestic"],
               "Other": ["other"]}
DEGREES = {"PhD": ["phd", "ph.d", "doctorate", "doctoral"],
           "Masters": ["master", "masters", "m.s", "ms", "m.a", "ma", "m.sc", "msc", "meng", "mengg"]}
# What a decision cell says, and the decision it stands for. The space in "wait list" is optional.
DECISIONS = {"accepted": "Accepted", "rejected": "Rejected", "wait list": "Wait listed",
             "wait listed": "Wait listed", "interview": "Interview"}
# Words that mark a listing cell as the decision cell.
DECISION_CELL = ["accepted", "rejected", "wait list", "waitlisted", "interview"]
WRITING_SCORE = r"[0-6](?:\.\d)?"


def whole_words(words: Iterable[str], any_case: bool = True) -> str:
    """A pattern for any of ``words`` (group 1) between word boundaries; spaces in them are optional."""
    options = "|".join(r"\s*".join(map(re.escape, w.split(" "))) for w in words)
    return rf"(?{'i' if any_case else ''}U)\b({options})\b"


def _after(label: str, value: str) -> str:
    """A pattern for ``value`` (group 1) behind a label, with any colons and white space between."""
    return rf"(?iU)\b(?:{label})[:\s]*({value})\b"


def _before(label: str, value: str) -> str:
    return rf"(?iU)\b({value})\s*{label}\b"


def _text(c: Column | str) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def _found(c: Column | str, *patterns: str) -> Column:
    """What the first pattern that matches at all finds."""
    tries = [F.nullif(F.regexp_extract(_text(c), p, 1), F.lit("")) for p in patterns]
    return F.coalesce(*tries, F.lit(""))


def _score(c: Column | str, pattern: str, fits: Callable[[Column], Column]) -> Column:
    """The first three-digit number behind ``pattern`` whose value ``fits``; null without one."""
    numbers = F.regexp_extract_all(_text(c), F.lit(pattern), F.lit(1))
    return F.try_element_at(F.filter(numbers, lambda n: fits(n.try_cast("int"))), F.lit(1))


def _labelled(c: Column | str, rules: dict[str, list[str]], test: Callable[[Column, list[str]], Column]) -> Column:
    """The name of the first rule whose words pass the test."""
    return F.coalesce(*(F.when(test(_text(c), words), F.lit(name)) for name, words in rules.items()), F.lit(""))


def _start_term(c: Column | str, group: int) -> Column:
    return F.regexp_extract(_text(c), rf"(?iU)\b({'|'.join(SEASONS)})\s+(20\d\d)\b", group)


def extract_term(c: Column | str) -> Column:
    """The season of the start term ('Fall')."""
    return F.initcap(_start_term(c, 1))


def extract_term_full(c: Column | str) -> Column:
    """Season and year of the start term ('Fall 2026')."""
    return F.trim(F.concat_ws(" ", extract_term(c), _start_term(c, 2)))


def extract_citizenship(c: Column | str) -> Column:
    """International, American or Other."""
    def mentions(text: Column, parts: list[str]) -> Column:
        return F.lower(text).rlike("|".join(map(re.escape, parts)))
    return _labelled(c, CITIZENSHIP, mentions)


def extract_gpa(c: Column | str) -> Column:
    """A labelled grade below 5 with one or two decimals ('GPA: 3.85' gives '3.85')."""
    return _found(c, _after("GPA", r"[0-4]\.\d\d?"))


def extract_degree(c: Column | str) -> Column:
    """PhD or Masters. In short brackets a PhD may be part of a word, as in '(PhDs)'."""
    named = _labelled(c, DEGREES, lambda text, words: text.rlike(whole_words(words)))
    in_brackets = F.lower(_found(c, r"\(([^)]{1,10})\)")).contains("phd")
    return F.when((named == "") & in_brackets, F.lit("PhD")).otherwise(named)


def extract_gre(c: Column | str) -> Column:
    """struct(gre_general, gre_verbal, gre_aw). A labelled total may be any number from 200 to 399; without a
    label it must be a possible total, 260 to 340. Verbal scores are of the present or the older scale."""
    def verbal(n: Column) -> Column:
        return n.between(100, 199) | n.between(300, 399)
    total = F.coalesce(_score(c, _after("GRE", r"\d{3}"), lambda n: n.between(200, 399)),
                       _score(c, r"(?U)\b(\d{3})\b", lambda n: n.between(260, 340)), F.lit(""))
    return F.struct(
        total.alias("gre_general"),
        F.coalesce(_score(c, _after("V|Verbal", r"\d{3}"), verbal), _score(c, _before("V", r"\d{3}"), verbal),
                   F.lit("")).alias("gre_verbal"),
        _found(c, _after("AW|Writing", WRITING_SCORE), _before("AW", WRITING_SCORE)).alias("gre_aw"))


def extract_status(c: Column | str) -> Column:
    """The decision that a decision cell names; without one, the cell's own text in single spaces."""
    named = [F.when(_text(c).rlike(whole_words([words])), F.lit(name)) for words, name in DECISIONS.items()]
    return F.coalesce(*named, collapse_ws(_text(c)))


def extract_status_date(c: Column | str) -> Column:
    """A day and a short month name, such as '5 Mar'."""
    return _found(c, r"(?U)\b(\d\d?\s+[A-Za-z]{3})\b")


def split_program_degree(c: Column | str) -> Column:
    """struct(program_name, degree) of a program cell such as 'Computer Science (MS)'."""
    parts = F.split(_text(c), r"\(", -1)
    degree = F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))
    return F.struct(strip_ws(parts[0]).alias("program_name"),
                    strip_ws(F.replace(degree, F.lit(")"), F.lit(""))).alias("degree"))
