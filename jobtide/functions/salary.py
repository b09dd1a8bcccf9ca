"""Salary and experience grammars of the five job boards.

Each board phrases pay its own way, so each gets its own set of rules.  All
rules are ``Column`` expressions over the cleaned salary text; a parser
returns a struct ``(min_salary, max_salary, parse_error)`` in million VND per
month, with 0 meaning "not stated".

Rules of one board apply in order and a later rule overwrites only the bounds
it sets, so the ``when`` chains below list the rules last-to-first.  A rule
that matches but cannot read its amount flags ``parse_error`` and nulls both
bounds instead of failing the job.  Tests are case-sensitive on the text as
stored, so parsing runs on the accented text before any folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import clean_field, strip_whitespace, tokens

# Board names as the postings carry them.
BOARDS = ("topcv", "careerlink", "careerviet", "itviec", "vietnamworks")

# US dollars to million VND: 25,000 VND per dollar.
USD_TO_MILLION_VND = 25000 / 1000000
# A converted single dollar amount above this is read as yearly pay.
YEARLY_THRESHOLD = 100
MONTHS_PER_YEAR = 12

# Keywords of the salary text, as the boards print them: "up to" (topcv,
# vietnamworks), "million" (careerlink), "above" and "up to" (careerviet),
# "Tr" for million (careerviet), the dollar marker, and "year" for experience.
UP_TO_TOPCV = "Tới"
MILLION = "triệu"
ABOVE = "Trên"
UP_TO_CAREERVIET = "Lên đến"
MILLION_SHORT = "Tr"
USD = "USD"
YEAR = "năm"

_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"
_PLAIN_INTEGER = r"^[0-9]+$"

def amount(c: Column, strip: bool = True) -> Column:
    """A plain decimal amount as double; NULL when missing or not a plain number.

    Edge whitespace is ignored; ``strip=False`` skips that step for tokens,
    which cannot contain whitespace.
    """
    t = strip_whitespace(c) if strip else c
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double"))


def _to_vnd(x: Column, is_usd: Column) -> Column:
    return F.when(is_usd, x * F.lit(USD_TO_MILLION_VND)).otherwise(x)


def _to_monthly(x: Column, is_usd: Column) -> Column:
    """Convert a single amount; a converted dollar amount above 100 is yearly."""
    v = _to_vnd(x, is_usd)
    return F.when(is_usd & (v > YEARLY_THRESHOLD), F.floor(v / MONTHS_PER_YEAR).cast("double")).otherwise(v)


def _result(min_v: Column, max_v: Column, error: Column) -> Column:
    error = F.coalesce(error, F.lit(False))
    return F.struct(
        F.when(~error, min_v).cast("double").alias("min_salary"),
        F.when(~error, max_v).cast("double").alias("max_salary"),
        error.alias("parse_error"),
    )


def _first_token(c: Column) -> Column:
    return F.try_element_at(tokens(c), F.lit(1))


def _pieces(s: Column) -> dict[str, Column]:
    """Token lists and range parts of the cleaned text (commas removed).

    ``label_*`` read only the part after the first colon, for careerviet's
    "Lương: ..." text.
    """
    body = F.regexp_replace(s, ",", "")
    labelled = F.regexp_replace(F.try_element_at(F.split(s, ":", -1), F.lit(2)), ",", "")
    return {
        "toks": tokens(body),
        "parts": F.split(body, " - ", -1),
        "label_toks": tokens(labelled),
        "label_parts": F.split(labelled, " - ", -1),
    }


def _part(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def _amounts(p: dict[str, Column]) -> dict[str, Column]:
    """Every amount any rule may read, as double or NULL when not a plain number."""
    toks, parts, ltoks, lparts = p["toks"], p["parts"], p["label_toks"], p["label_parts"]

    def tok(arr: Column, i: int) -> Column:
        return amount(F.try_element_at(arr, F.lit(i)), strip=False)

    def first(part: Column) -> Column:
        return amount(_first_token(part), strip=False)

    return {
        "tok1": tok(toks, 2),
        "single": F.when(F.size(toks) == 2, tok(toks, 1)).otherwise(tok(toks, 2)),
        "left": amount(_part(parts, 1)),
        "left0": first(_part(parts, 1)),
        "right0": first(_part(parts, 2)),
        "label_tok1": tok(ltoks, 2),
        "label_tok2": tok(ltoks, 3),
        "label_left": amount(_part(lparts, 1)),
        "label_left0": first(_part(lparts, 1)),
        "label_right0": first(_part(lparts, 2)),
    }


def _flags(s: Column) -> dict[str, Column]:
    return {
        "usd": s.contains(USD),
        "ranged": s.contains("-"),
        "up_to": s.startswith(UP_TO_TOPCV),
        "million": s.contains(MILLION),
        "above": s.contains(ABOVE),
        "up_to_label": s.contains(UP_TO_CAREERVIET),
        "million_short": s.contains(MILLION_SHORT),
    }


def _topcv_rules(a: dict[str, Column], f: dict[str, Column]) -> Column:
    usd, up_to, ranged = f["usd"], f["up_to"], f["ranged"]
    up_to_max = _to_monthly(a["tok1"], usd)
    range_min = _to_vnd(a["left"], usd)
    range_max = _to_vnd(a["right0"], usd)
    error = (up_to & a["tok1"].isNull()) | (ranged & (a["left"].isNull() | a["right0"].isNull()))
    min_v = F.when(ranged, range_min).otherwise(F.lit(0.0))
    max_v = F.when(ranged, range_max).when(up_to, up_to_max).otherwise(F.lit(0.0))
    return _result(min_v, max_v, error)


def _careerlink_rules(a: dict[str, Column], f: dict[str, Column]) -> Column:
    usd, ranged = f["usd"], f["ranged"]
    single = f["million"] & ~ranged
    single_max = _to_monthly(a["single"], usd)
    error = (single & a["single"].isNull()) | (ranged & (a["left0"].isNull() | a["right0"].isNull()))
    min_v = F.when(ranged, _to_vnd(a["left0"], usd)).otherwise(F.lit(0.0))
    max_v = F.when(ranged, _to_vnd(a["right0"], usd)).when(single, single_max).otherwise(F.lit(0.0))
    return _result(min_v, max_v, error)


def _careerviet_rules(a: dict[str, Column], f: dict[str, Column]) -> Column:
    usd, ranged = f["usd"], f["ranged"]
    above = f["above"] & ~ranged
    up_to = f["up_to_label"]
    vnd_range = ranged & f["million_short"]
    usd_range = ranged & usd
    rate = F.lit(USD_TO_MILLION_VND)
    error = (
        (above & a["label_tok1"].isNull())
        | (up_to & a["label_tok2"].isNull())
        | (vnd_range & (a["label_left0"].isNull() | a["label_right0"].isNull()))
        | (usd_range & (a["label_left"].isNull() | a["label_right0"].isNull()))
    )
    min_v = (
        F.when(usd_range, a["label_left"] * rate)
        .when(vnd_range, a["label_left0"])
        .otherwise(F.lit(0.0))
    )
    max_v = (
        F.when(usd_range, a["label_right0"] * rate)
        .when(vnd_range, a["label_right0"])
        .when(up_to, _to_monthly(a["label_tok2"], usd))
        .when(above, _to_monthly(a["label_tok1"], usd))
        .otherwise(F.lit(0.0))
    )
    return _result(min_v, max_v, error)


def _zero() -> Column:
    return _result(F.lit(0.0), F.lit(0.0), F.lit(False))


def _inline(salary: Column) -> tuple[dict[str, Column], dict[str, Column]]:
    s = clean_field(salary)
    return _amounts(_pieces(s)), _flags(s)


def salary_topcv(salary: Column) -> Column:
    """topcv (and vietnamworks): "Tới X ..." sets the maximum; "X - Y ..." sets both."""
    return _topcv_rules(*_inline(salary))


def salary_careerlink(salary: Column) -> Column:
    """careerlink: "X triệu" / "Trên X triệu" set the maximum; "X u - Y u" sets both."""
    return _careerlink_rules(*_inline(salary))


def salary_careerviet(salary: Column) -> Column:
    """careerviet: labelled text "Lương: ..."; only the part after the label is read."""
    return _careerviet_rules(*_inline(salary))


def salary_itviec(salary: Column) -> Column:
    """itviec hides pay behind a sign-in, so its text is discarded: always 0, 0."""
    return _zero()


def salary_vietnamworks(salary: Column) -> Column:
    """vietnamworks runs the topcv rules, formats they cannot read included."""
    return salary_topcv(salary)


def _dispatch(source: Column, a: dict[str, Column], f: dict[str, Column]) -> Column:
    return (
        F.when(source.isin("topcv", "vietnamworks"), _topcv_rules(a, f))
        .when(source == "careerlink", _careerlink_rules(a, f))
        .when(source == "careerviet", _careerviet_rules(a, f))
        .otherwise(_zero())
    )


def salary_for_board(source: Column, salary: Column) -> Column:
    """Dispatch on the board name; an unknown board gets 0, 0 without error."""
    return _dispatch(source, *_inline(salary))


def with_salary(df: DataFrame, source: str = "source", salary: str = "salary", out: str = "_pay") -> DataFrame:
    """Add the parsed pay struct as ``out``, for cards of any board.

    Parsing runs in stages -- cleaned text, token lists, candidate amounts,
    rules -- each its own projection referencing the previous one by name, so
    every regex runs once per row and no generated method outgrows the JVM's
    limit on method size.  Pieces a board never reads are not computed for
    its cards.
    """
    text = "_salary_text"
    board = F.col(source)
    labelled = board == "careerviet"
    plain = board.isin("topcv", "vietnamworks", "careerlink")
    staged = df.withColumn(text, F.when(labelled | plain, clean_field(F.col(salary))))
    pieces = _pieces(F.col(text))
    guard = {"toks": plain, "parts": plain, "label_toks": labelled, "label_parts": labelled}
    staged = staged.withColumns({f"_salary_{k}": F.when(guard[k], v) for k, v in pieces.items()})
    refs = {k: F.col(f"_salary_{k}") for k in pieces}
    amounts = _amounts(refs)
    flags = _flags(F.col(text))
    staged = staged.withColumns({f"_amount_{k}": v for k, v in amounts.items()})
    staged = staged.withColumns({f"_flag_{k}": v for k, v in flags.items()})
    a = {k: F.col(f"_amount_{k}") for k in amounts}
    f = {k: F.col(f"_flag_{k}") for k in flags}
    temp = [text, *[f"_salary_{k}" for k in pieces], *[f"_amount_{k}" for k in amounts], *[f"_flag_{k}" for k in flags]]
    return staged.withColumn(out, _dispatch(board, a, f)).drop(*temp)


def parse_experience(exp: Column) -> Column:
    """Years of experience from topcv text: the token before "năm", else 0.

    Returns ``struct<final_exp:int, parse_error:boolean>``.
    """
    t = clean_field(exp)
    has_year = t.contains(YEAR)
    tok = F.try_element_at(tokens(t), F.lit(-2))
    years = F.when(tok.rlike(_PLAIN_INTEGER), tok.try_cast("int"))
    error = has_year & years.isNull()
    return F.struct(
        F.when(has_year, years).otherwise(F.lit(0)).alias("final_exp"),
        error.alias("parse_error"),
    )


def midpoint(min_salary: Column, max_salary: Column) -> Column:
    """Midpoint of a pay range; an unstated minimum halves the maximum."""
    return F.when(min_salary > 0, (min_salary + max_salary) / 2).otherwise(max_salary / 2)
