"""Reference SQL (DuckDB dialect) for the staged tables.

Each constant is one SELECT over the raw extracts registered as views under
their table names.  Tests run them in DuckDB and compare with the Spark
operators, so these state independently what staging must return.
"""

from shiftwise.functions.nulls import NULL_TOKENS
from shiftwise.sources.raw import RAW_TYPES
from shiftwise.operators.staging import RENAMES

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _text(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


def _day_first(col: str) -> str:
    t = _text(col)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END")


def _year_month(col: str) -> str:
    t = _text(col)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m') AS DATE) END")


def _flag(col: str) -> str:
    t = _text(col)
    return f"NOT coalesce(lower({t}) = 'false' OR TRY_CAST({t} AS DOUBLE) = 0, false)"


def _columns(table: str, special: dict[str, str]) -> list[str]:
    out = []
    for raw_name, raw_type in RAW_TYPES[table]:
        target = RENAMES[table].get(raw_name, raw_name)
        if target in special:
            expr = special[target]
        elif raw_type == "string":
            expr = _text(raw_name)
        elif raw_type == "timestamp":
            expr = f"CAST({raw_name} AS TIMESTAMP)"
        else:
            expr = raw_name
        out.append(f"{expr} AS {target}")
    return out


def _select(table: str, special: dict[str, str]) -> str:
    return f"SELECT {', '.join(_columns(table, special))} FROM {table}"


STAGED_EMPLOYEES_SQL = f"""
SELECT *, exit_date IS NULL AS is_active,
       CAST(date_diff('day', hire_date, coalesce(exit_date, DATE '2025-01-01')) AS INTEGER) AS tenure_days,
       CASE WHEN age >= 0 AND age < 25 THEN '<25' WHEN age >= 25 AND age < 35 THEN '25-34'
            WHEN age >= 35 AND age < 45 THEN '35-44' WHEN age >= 45 AND age < 55 THEN '45-54'
            WHEN age >= 55 AND age < 100 THEN '55+' END AS age_band
FROM ({_select('employees', {'age': 'CAST(Age AS INTEGER)', 'hire_date': _day_first('Hire_Date'), 'exit_date': _day_first('Exit_Date')})})
"""

STAGED_STORES_SQL = _select("stores", {"opening_date": _day_first("Opening_Date")})

STAGED_MONTHLY_PERFORMANCE_SQL = f"""
SELECT *, CAST(year(year_month) AS INTEGER) AS year, CAST(month(year_month) AS INTEGER) AS month
FROM ({_select('monthly_performance', {'year_month': _year_month('Year_Month'), 'promotion_flag': _flag('Promotion_Flag'), 'salary_increase_flag': _flag('Salary_Increase_Flag')})})
"""

STAGED_ROLE_KPIS_SQL = f"""
SELECT *, CAST(year(year_month) AS INTEGER) AS year, CAST(month(year_month) AS INTEGER) AS month
FROM ({_select('role_kpis', {'year_month': _year_month('Year_Month')})})
"""

STAGED_BUSINESS_OUTCOMES_SQL = f"""
SELECT *, CAST(year(year_month) AS INTEGER) AS year, CAST(month(year_month) AS INTEGER) AS month,
       round_even(sales_actual / nullif(CAST(sales_target AS DOUBLE), 0) * 100 * 100, 0) / 100 AS sales_achievement_pct
FROM ({_select('business_outcomes', {'year_month': _year_month('Year_Month')})})
"""

# WITH clause naming the five staged tables, for queries built on top of them.
STAGED_CTES_SQL = f"""
stg_employees AS ({STAGED_EMPLOYEES_SQL}),
stg_stores AS ({STAGED_STORES_SQL}),
stg_monthly_performance AS ({STAGED_MONTHLY_PERFORMANCE_SQL}),
stg_role_kpis AS ({STAGED_ROLE_KPIS_SQL}),
stg_business_outcomes AS ({STAGED_BUSINESS_OUTCOMES_SQL})
"""


def _raw_select(table: str) -> str:
    cols = []
    for raw_name, raw_type in RAW_TYPES[table]:
        if raw_type == "string":
            cols.append(f"{_text(raw_name)} AS {raw_name}")
        elif raw_type == "timestamp":
            cols.append(f"CAST({raw_name} AS TIMESTAMP) AS {raw_name}")
        else:
            cols.append(raw_name)
    return f"SELECT {', '.join(cols)} FROM {table}"


# The raw extracts as read: text null tokens cleared, nothing else changed.
RAW_EMPLOYEES_SQL = _raw_select("employees")
RAW_STORES_SQL = _raw_select("stores")
RAW_MONTHLY_PERFORMANCE_SQL = _raw_select("monthly_performance")
RAW_ROLE_KPIS_SQL = _raw_select("role_kpis")
RAW_BUSINESS_OUTCOMES_SQL = _raw_select("business_outcomes")
