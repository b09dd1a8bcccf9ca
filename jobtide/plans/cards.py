"""Jobs over the raw job cards (``job_cards``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import salary as sal
from jobtide.operators import cards as card_ops
from jobtide.operators import postings as post
from jobtide.operators.parallel import spread
from jobtide.sinks.topics import write_topic
from jobtide.session import run_folder
from jobtide.sources.tables import read_table

# Unicode whitespace (what Python's str.isspace accepts) as an RE2 class, for the SQL below.
_WS = r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NWS = _WS.replace("[", "[^", 1)
_PLAIN = r"^[0-9]+(\.[0-9]+)?$"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _clean(expr: str) -> str:
    return f"coalesce({_strip(expr)}, 'Not Available')"


def _amount(expr: str) -> str:
    e = _strip(expr)
    return f"(CASE WHEN regexp_matches({e}, '{_PLAIN}') THEN CAST({e} AS DOUBLE) END)"


def _toks(expr: str) -> str:
    return f"regexp_extract_all({expr}, '{_NWS}+')"


def _cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "job_cards"))


# --------------------------------------------------------------------------
# fill_missing_fields


def fill_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned card text: edge whitespace stripped, absent fields 'Not Available'."""
    return post.fill_missing_fields(_cards(spark, data_dir))


FILL_MISSING_FIELDS_SQL = f"""
SELECT card_id, source,
       {_clean('position')} AS position, {_clean('company')} AS company,
       {_clean('salary')} AS salary, {_clean('address')} AS address,
       CASE WHEN source = 'topcv' THEN {_clean('exp')} END AS exp
FROM job_cards
"""


# --------------------------------------------------------------------------
# salary parsers, one per board


def _salary_rows(spark: SparkSession, data_dir: str, board: str, parser) -> DataFrame:
    cards = _cards(spark, data_dir).where(F.col("source") == board)
    return cards.select("card_id", parser(F.col("salary")).alias("_p")).select(
        "card_id", "_p.min_salary", "_p.max_salary", "_p.parse_error"
    )


def salary_topcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """topcv pay text -> (min_salary, max_salary, parse_error)."""
    return _salary_rows(spark, data_dir, "topcv", sal.salary_topcv)


def salary_careerlink(spark: SparkSession, data_dir: str) -> DataFrame:
    """careerlink pay text -> (min_salary, max_salary, parse_error)."""
    return _salary_rows(spark, data_dir, "careerlink", sal.salary_careerlink)


def salary_careerviet(spark: SparkSession, data_dir: str) -> DataFrame:
    """careerviet labelled pay text -> (min_salary, max_salary, parse_error)."""
    return _salary_rows(spark, data_dir, "careerviet", sal.salary_careerviet)


def salary_itviec(spark: SparkSession, data_dir: str) -> DataFrame:
    """itviec cards: pay text is discarded, bounds are 0, 0."""
    return _salary_rows(spark, data_dir, "itviec", sal.salary_itviec)


def salary_vietnamworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """vietnamworks pay text, read with the topcv rules."""
    return _salary_rows(spark, data_dir, "vietnamworks", sal.salary_vietnamworks)


def _topcv_rules_sql(board: str) -> str:
    return f"""
WITH c AS (SELECT card_id, {_clean('salary')} AS s FROM job_cards WHERE source = '{board}'),
b AS (SELECT card_id, s, replace(s, ',', '') AS body, contains(s, 'USD') AS usd,
             starts_with(s, 'Tới') AS up, contains(s, '-') AS rng FROM c),
t AS (SELECT *, {_toks('body')} AS toks, string_split(body, ' - ') AS parts FROM b),
a AS (SELECT *,
        {_amount('toks[2]')} AS up_raw,
        {_amount('parts[1]')} AS lo_raw,
        {_amount(_toks('parts[2]') + '[1]')} AS hi_raw FROM t),
v AS (SELECT *,
        CASE WHEN usd THEN up_raw * 0.025::DOUBLE ELSE up_raw END AS up_v,
        CASE WHEN usd THEN lo_raw * 0.025::DOUBLE ELSE lo_raw END AS lo_v,
        CASE WHEN usd THEN hi_raw * 0.025::DOUBLE ELSE hi_raw END AS hi_v FROM a),
w AS (SELECT *, CASE WHEN usd AND up_v > 100 THEN floor(up_v / 12) ELSE up_v END AS up_m,
        coalesce((up AND up_raw IS NULL) OR (rng AND (lo_raw IS NULL OR hi_raw IS NULL)), false) AS err
      FROM v)
SELECT card_id,
       CASE WHEN err THEN NULL WHEN rng THEN lo_v ELSE 0.0 END::DOUBLE AS min_salary,
       CASE WHEN err THEN NULL WHEN rng THEN hi_v WHEN up THEN up_m ELSE 0.0 END::DOUBLE AS max_salary,
       err AS parse_error
FROM w
"""


SALARY_TOPCV_SQL = _topcv_rules_sql("topcv")
SALARY_VIETNAMWORKS_SQL = _topcv_rules_sql("vietnamworks")

SALARY_CAREERLINK_SQL = f"""
WITH c AS (SELECT card_id, {_clean('salary')} AS s FROM job_cards WHERE source = 'careerlink'),
b AS (SELECT card_id, s, replace(s, ',', '') AS body, contains(s, 'USD') AS usd,
             contains(s, 'triệu') AND NOT contains(s, '-') AS single, contains(s, '-') AS rng FROM c),
t AS (SELECT *, {_toks('body')} AS toks, string_split(body, ' - ') AS parts FROM b),
a AS (SELECT *,
        {_amount("CASE WHEN len(toks) = 2 THEN toks[1] ELSE toks[2] END")} AS one_raw,
        {_amount(_toks('parts[1]') + '[1]')} AS lo_raw,
        {_amount(_toks('parts[2]') + '[1]')} AS hi_raw FROM t),
v AS (SELECT *,
        CASE WHEN usd THEN one_raw * 0.025::DOUBLE ELSE one_raw END AS one_v,
        CASE WHEN usd THEN lo_raw * 0.025::DOUBLE ELSE lo_raw END AS lo_v,
        CASE WHEN usd THEN hi_raw * 0.025::DOUBLE ELSE hi_raw END AS hi_v FROM a),
w AS (SELECT *, CASE WHEN usd AND one_v > 100 THEN floor(one_v / 12) ELSE one_v END AS one_m,
        coalesce((single AND one_raw IS NULL) OR (rng AND (lo_raw IS NULL OR hi_raw IS NULL)), false) AS err
      FROM v)
SELECT card_id,
       CASE WHEN err THEN NULL WHEN rng THEN lo_v ELSE 0.0 END::DOUBLE AS min_salary,
       CASE WHEN err THEN NULL WHEN rng THEN hi_v WHEN single THEN one_m ELSE 0.0 END::DOUBLE AS max_salary,
       err AS parse_error
FROM w
"""

SALARY_CAREERVIET_SQL = f"""
WITH c AS (SELECT card_id, {_clean('salary')} AS s FROM job_cards WHERE source = 'careerviet'),
b AS (SELECT card_id, s, replace(string_split(s, ':')[2], ',', '') AS body, contains(s, 'USD') AS usd,
             contains(s, '-') AS rng FROM c),
f AS (SELECT *, contains(s, 'Trên') AND NOT rng AS above, contains(s, 'Lên đến') AS upto,
             rng AND contains(s, 'Tr') AS vnd_rng, rng AND usd AS usd_rng FROM b),
t AS (SELECT *, {_toks('body')} AS toks, string_split(body, ' - ') AS parts FROM f),
a AS (SELECT *,
        {_amount('toks[2]')} AS above_raw,
        {_amount('toks[3]')} AS upto_raw,
        {_amount(_toks('parts[1]') + '[1]')} AS lo_first,
        {_amount('parts[1]')} AS lo_whole,
        {_amount(_toks('parts[2]') + '[1]')} AS hi_raw FROM t),
v AS (SELECT *,
        CASE WHEN usd THEN above_raw * 0.025::DOUBLE ELSE above_raw END AS above_v,
        CASE WHEN usd THEN upto_raw * 0.025::DOUBLE ELSE upto_raw END AS upto_v FROM a),
w AS (SELECT *,
        CASE WHEN usd AND above_v > 100 THEN floor(above_v / 12) ELSE above_v END AS above_m,
        CASE WHEN usd AND upto_v > 100 THEN floor(upto_v / 12) ELSE upto_v END AS upto_m,
        coalesce((above AND above_raw IS NULL) OR (upto AND upto_raw IS NULL)
          OR (vnd_rng AND (lo_first IS NULL OR hi_raw IS NULL))
          OR (usd_rng AND (lo_whole IS NULL OR hi_raw IS NULL)), false) AS err
      FROM v)
SELECT card_id,
       CASE WHEN err THEN NULL WHEN usd_rng THEN lo_whole * 0.025::DOUBLE WHEN vnd_rng THEN lo_first
            ELSE 0.0 END::DOUBLE AS min_salary,
       CASE WHEN err THEN NULL WHEN usd_rng THEN hi_raw * 0.025::DOUBLE WHEN vnd_rng THEN hi_raw
            WHEN upto THEN upto_m WHEN above THEN above_m ELSE 0.0 END::DOUBLE AS max_salary,
       err AS parse_error
FROM w
"""

SALARY_ITVIEC_SQL = """
SELECT card_id, 0.0::DOUBLE AS min_salary, 0.0::DOUBLE AS max_salary, false AS parse_error
FROM job_cards WHERE source = 'itviec'
"""


# --------------------------------------------------------------------------
# experience


def parse_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """topcv experience text -> required years (final_exp) and parse_error."""
    cards = _cards(spark, data_dir).where(F.col("source") == "topcv")
    return cards.select("card_id", sal.parse_experience(F.col("exp")).alias("_e")).select(
        "card_id", "_e.final_exp", "_e.parse_error"
    )


PARSE_EXPERIENCE_SQL = f"""
WITH c AS (SELECT card_id, {_clean('exp')} AS t FROM job_cards WHERE source = 'topcv'),
k AS (SELECT card_id, contains(t, 'năm') AS has_year, {_toks('t')} AS toks FROM c),
v AS (SELECT card_id, has_year,
        CASE WHEN regexp_matches(toks[-2], '^[0-9]+$') AND len(toks) >= 2 THEN TRY_CAST(toks[-2] AS INTEGER) END AS yrs
      FROM k)
SELECT card_id, CASE WHEN has_year THEN yrs ELSE 0 END AS final_exp,
       coalesce(has_year AND yrs IS NULL, false) AS parse_error
FROM v
"""


# --------------------------------------------------------------------------
# cards to postings, folding and publishing


def cards_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every card of every board as one typed posting, accents kept."""
    return post.cards_to_postings(_cards(spark, data_dir))


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned card text folded to ASCII (position, company, address)."""
    return post.ascii_fold_cards(_cards(spark, data_dir))


def postings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one posting message per card to a posting-topic folder.

    Messages are written under a fresh folder of the shared working area and
    read back, so the result is what a consumer of the topic sees.
    """
    messages = post.postings_to_messages(post.cards_to_postings(_cards(spark, data_dir)))
    topic_dir = run_folder(spark, "posting-topic")
    write_topic(messages, topic_dir, extra_columns=("card_id",))
    return spark.read.parquet(topic_dir).select("card_id", "key", "value", "topic")


# --------------------------------------------------------------------------
# monitoring


def salary_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and day: cards with stated pay, unstated pay and parse errors."""
    return card_ops.salary_parse_quality(post.cards_to_postings(_cards(spark, data_dir)))


def usd_salary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, the share of cards quoting pay in US dollars."""
    return card_ops.usd_salary_share(_cards(spark, data_dir))


USD_SALARY_SHARE_SQL = """
SELECT source, count(*) AS cards,
       count(*) FILTER (WHERE contains(salary, 'USD') OR contains(salary, '$')) AS usd_cards,
       (count(*) FILTER (WHERE contains(salary, 'USD') OR contains(salary, '$')))::DOUBLE / count(*) AS usd_share
FROM job_cards GROUP BY source
"""


def title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies in job titles after folding accents and case."""
    return card_ops.title_term_counts(_cards(spark, data_dir))


_OTHER_BOARDS_PAY_SQL = """
SELECT card_id, 0.0::DOUBLE AS min_salary, 0.0::DOUBLE AS max_salary, false AS parse_error FROM job_cards
WHERE source IS NULL OR source NOT IN ('topcv', 'careerlink', 'careerviet', 'itviec', 'vietnamworks')
"""

CARDS_TO_POSTINGS_SQL = f"""
WITH pay AS (
  SELECT * FROM ({SALARY_TOPCV_SQL}) UNION ALL SELECT * FROM ({SALARY_CAREERLINK_SQL})
  UNION ALL SELECT * FROM ({SALARY_CAREERVIET_SQL}) UNION ALL SELECT * FROM ({SALARY_ITVIEC_SQL})
  UNION ALL SELECT * FROM ({SALARY_VIETNAMWORKS_SQL}) UNION ALL SELECT * FROM ({_OTHER_BOARDS_PAY_SQL})),
exp AS ({PARSE_EXPERIENCE_SQL})
SELECT c.card_id, {_clean('c.position')} AS position, {_clean('c.company')} AS company,
       {_clean('c.address')} AS address, c.source, c.query_day, pay.min_salary, pay.max_salary,
       CASE WHEN c.source = 'topcv' THEN exp.final_exp ELSE 0 END AS final_exp,
       pay.parse_error OR coalesce(exp.parse_error, false) AS parse_error
FROM job_cards c JOIN pay ON pay.card_id = c.card_id LEFT JOIN exp ON exp.card_id = c.card_id
"""

SALARY_PARSE_QUALITY_SQL = f"""
WITH p AS ({CARDS_TO_POSTINGS_SQL})
SELECT source, query_day, count(*) AS cards,
  count(*) FILTER (WHERE NOT parse_error AND (min_salary > 0 OR max_salary > 0)) AS stated,
  count(*) FILTER (WHERE NOT parse_error AND min_salary = 0 AND max_salary = 0) AS unstated,
  count(*) FILTER (WHERE parse_error) AS errors,
  (count(*) FILTER (WHERE parse_error))::DOUBLE / count(*) AS error_share
FROM p GROUP BY source, query_day
"""
