"""Common table expressions (DuckDB dialect) shared by the SQL versions of the queries."""

from __future__ import annotations

_JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_JSON_STRING_PATTERN = (
    r'''(?:"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'''
    r"""|'(?:[^'\\\x00-\x1f]|\\['"\\/bfnrt]|\\u[0-9a-fA-F]{4})*')"""
)
_JSON_ENTRY_PATTERN = rf"({_JSON_STRING_PATTERN}){_JSON_WHITESPACE_PATTERN}:{_JSON_WHITESPACE_PATTERN}({_JSON_STRING_PATTERN}|{_JSON_NUMBER_PATTERN}|true|false|null)"
_JSON_OBJECT_PATTERN = rf"{_JSON_WHITESPACE_PATTERN}\{{{_JSON_WHITESPACE_PATTERN}(?:{_JSON_ENTRY_PATTERN}(?:{_JSON_WHITESPACE_PATTERN},{_JSON_WHITESPACE_PATTERN}{_JSON_ENTRY_PATTERN})*)?{_JSON_WHITESPACE_PATTERN}\}}{_JSON_WHITESPACE_PATTERN}"

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def parse_month_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match(left({expr}, 7), '(19|20)[0-9]{{2}}-(0[1-9]|1[0-2])')
        THEN last_day(try_cast(left({expr}, 7) || '-01' AS DATE)) END"""


def parse_day_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match(left({expr}, 10), '(19|20)[0-9]{{2}}(-[0-9]{{2}}){{2}}')
        THEN try_cast(left({expr}, 10) AS DATE) END"""


def parse_price_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '-?[0-9]{{1,7}}([.][0-9]{{1,17}})?')
        THEN try_cast({expr} AS DECIMAL(24, 17)) END"""


def _convert_price_sql(currency: str) -> str:
    return f"""CASE WHEN currency = '{currency.upper()}' THEN amount::DECIMAL(38, 17)
        ELSE round(amount * {currency}.rate, 17)::DECIMAL(38, 17) END AS {currency}_price"""


# people: each customer's age band and whether they can be sent offers.
CUSTOMER_PROFILES_CTE = """
people AS (
    SELECT *,
        CASE WHEN age IS NULL OR age < 23 THEN 'S' WHEN age > 59 THEN 'R' ELSE 'A' END
            AS customer_group_by_age,
        club_member_status = 'ACTIVE' AND fashion_news_frequency = 'Regularly' AS reachable
    FROM customers)"""

# rates: the parsed exchange rate for each rate JSON string and currency code.
# facts: every purchase with its typed values, converted prices and product group.
FACT_CTES = rf"""{CUSTOMER_PROFILES_CTE},
dictionaries AS (
    SELECT dictionary,
        regexp_extract_all(dictionary, $p${_JSON_ENTRY_PATTERN}$p$, 1) AS keys,
        regexp_extract_all(dictionary, $p${_JSON_ENTRY_PATTERN}$p$, 2) AS items
    FROM (SELECT DISTINCT current_exchange_rate AS dictionary FROM purchases)
    WHERE regexp_full_match(dictionary, $p${_JSON_OBJECT_PATTERN}$p$)),
entries AS (
    SELECT dictionary, unnest(keys)[2:-2] AS name, unnest(items) AS item,
        generate_subscripts(keys, 1) AS place
    FROM dictionaries),
last_entries AS (
    SELECT dictionary, arg_max(item, place) AS item,
        upper(coalesce(try(('"' || name || '"')::JSON ->> '$'), name)) AS code
    FROM entries GROUP BY dictionary, code),
rates AS (
    SELECT dictionary, code, try_cast(trim(item, $p$'"$p$) AS DECIMAL(13, 8)) AS rate
    FROM last_entries
    WHERE regexp_full_match(item, $p${_JSON_NUMBER_PATTERN}|'{_JSON_NUMBER_PATTERN}'|"{_JSON_NUMBER_PATTERN}"$p$) AND rate IS NOT NULL),
typed AS (
    SELECT *, {parse_month_sql("t_dat")} AS part_date, {parse_day_sql("t_dat")} AS purchase_day,
        {parse_price_sql("price")} AS amount
    FROM purchases),
facts AS (
    SELECT typed.*, year(part_date) * 12 + month(part_date) AS month_no, usd.rate AS usd_rate,
        {_convert_price_sql("usd")}, {_convert_price_sql("eur")}, {_convert_price_sql("byn")},
        articles.article_id IS NOT NULL AS known_article, articles.product_group_name
    FROM typed
    LEFT JOIN rates usd ON usd.dictionary = current_exchange_rate AND usd.code = 'USD'
    LEFT JOIN rates eur ON eur.dictionary = current_exchange_rate AND eur.code = 'EUR'
    LEFT JOIN rates byn ON byn.dictionary = current_exchange_rate AND byn.code = 'BYN'
    LEFT JOIN articles ON articles.article_id = typed.article_id)"""

# streaks: one row per non-null customer ID and active month, with spend and full-history streak.
STREAK_CTES = f"""{FACT_CTES},
customer_months AS (
    SELECT customer_id, part_date, month_no, count(*) AS purchase_rows,
        sum(usd_price) AS usd_amount,
        month_no - row_number() OVER (PARTITION BY customer_id ORDER BY month_no) AS island
    FROM facts WHERE customer_id IS NOT NULL AND part_date IS NOT NULL
    GROUP BY customer_id, part_date, month_no),
streaks AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, island ORDER BY month_no)::INT AS streak
    FROM customer_months)"""


def build_mart_ctes(currency: str, predicate: str) -> str:
    """Build the ``currency_mart`` and wider ``summary`` CTEs over facts matching ``predicate``."""
    price_col = f"{currency.lower()}_price"
    return f"""
seen AS (SELECT * FROM facts WHERE part_date IS NOT NULL AND ({predicate})),
counted AS (
    SELECT *, count(product_group_name)
        OVER (PARTITION BY part_date, customer_id, product_group_name) AS group_rows
    FROM seen),
summary AS (
    SELECT part_date, month_no, customer_id, customer_group_by_age, reachable,
        sum({price_col}) AS transaction_amount, '{currency}' AS dm_currency,
        first(article_id ORDER BY {price_col} DESC, t_dat, article_id NULLS LAST)
            FILTER ({price_col} IS NOT NULL) AS most_exp_article_id,
        count(*) AS number_of_articles,
        count(DISTINCT product_group_name) AS number_of_product_groups,
        first(product_group_name ORDER BY group_rows DESC, product_group_name)
            AS most_freq_product_group_name
    FROM counted LEFT JOIN people USING (customer_id)
    GROUP BY part_date, month_no, customer_id, customer_group_by_age, reachable),
currency_mart AS (
    SELECT part_date, customer_id, customer_group_by_age, transaction_amount, most_exp_article_id,
        number_of_articles, number_of_product_groups, dm_currency
    FROM summary)"""


def build_currency_mart_sql(currency: str, predicate: str) -> str:
    """Build the currency mart query over facts matching ``predicate``."""
    return f"WITH {FACT_CTES}, {build_mart_ctes(currency, predicate)} SELECT * FROM currency_mart"


def build_loyalty_mart_sql(currency: str, predicate: str, level_expr: str) -> str:
    """Build the loyalty mart query over facts matching ``predicate``, at level ``level_expr``."""
    return f"""
WITH {FACT_CTES}, {build_mart_ctes(currency, predicate)},
islands AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY customer_id ORDER BY month_no) AS island
    FROM summary)
SELECT part_date, customer_id, customer_group_by_age, transaction_amount, dm_currency,
    most_exp_article_id, number_of_articles, number_of_product_groups, most_freq_product_group_name,
    CASE WHEN customer_id IS NULL THEN 1
        ELSE row_number() OVER (PARTITION BY customer_id, island ORDER BY month_no)
    END::INT AS loyal_months_nr,
    (loyal_months_nr >= {level_expr})::INT AS customer_loyality,
    coalesce(customer_loyality = 1 AND reachable, false)::INT AS offer
FROM islands"""


def tokenize_sql(expr: str) -> str:
    """Return a SQL expression that splits ``expr`` into a list of normalised tokens."""
    return f"""list_filter(
        list_transform(regexp_split_to_array({expr}, '{WHITESPACE_PATTERN}'),
            lambda piece: regexp_replace(lower(piece), '[^a-z1-9'']', '', 'g')),
        lambda word: word <> '')"""


def build_tokens_cte(table: str, column: str) -> str:
    """Build the ``tokens`` CTE: each ``word`` of a text column with the next two on its line."""
    return rf"""
split_lines AS (
    SELECT * EXCLUDE ({column}), unnest(regexp_split_to_array({column}, '[\r\n]')) AS line
    FROM {table}),
word_lists AS (SELECT * EXCLUDE (line), {tokenize_sql("line")} AS words FROM split_lines),
tokens AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, unnest(words[2:]) AS second,
        unnest(words[3:]) AS third
    FROM word_lists)"""


TOKENS_CTE = build_tokens_cte("text_lines", "value")

# purchase_lines: raw purchase CSV lines, parsed into typed columns.
PURCHASE_LINES_CTE = f"""
purchase_lines AS (
    SELECT *, string_split(value, ',') AS fields, {parse_day_sql("fields[1]")} AS t_dat,
        nullif(fields[2], '') AS customer_id, nullif(fields[3], '') AS article_id,
        {parse_price_sql("fields[4]")} AS price
    FROM purchase_csv_lines)"""
