"""DuckDB reference queries for the audit jobs."""

from tieout.functions.terms_sql import RUN_DATE, null_safe_in, count_where, total
from tieout.jobs import erp_sql, instalment_sql, notary_sql
from tieout.jobs.extraction_sql import NOTARY_FEES_INGEST

REJECT_REASON_HISTOGRAM = f"""
    WITH rejects AS (
        SELECT *, count(*) OVER (PARTITION BY dataset) AS rejected_rows
        FROM (
            SELECT 'instalment_clean' AS dataset, reasons FROM ({instalment_sql.INSTALMENT_CLEAN})
            UNION ALL SELECT 'instalment_system_clean', reason FROM ({instalment_sql.INSTALMENT_SYSTEM_CLEAN})
            UNION ALL SELECT 'notary_clean', reasons FROM ({notary_sql.NOTARY_CLEAN})
            UNION ALL SELECT 'notary_system_clean', reasons FROM ({notary_sql.NOTARY_SYSTEM_CLEAN})
        )
        WHERE reasons IS NOT NULL
    )
    SELECT dataset, trim(piece) AS reason, count(*) AS row_count, rejected_rows
    FROM (SELECT *, unnest(string_split(reasons, ';')) AS piece FROM rejects) GROUP BY ALL
"""

# Maps each check name to a query that returns the key and a violation flag for every checked row.
_CHECKS = {
    "inclusion_not_in_ledger": "SELECT parcela, parcela NOT IN (SELECT title_key FROM titles) FROM inclusion",
    "inclusion_in_system": "SELECT parcela, parcela IN (SELECT parcela FROM held) FROM inclusion",
    "inclusion_in_rejects": (
        f"SELECT parcela, {null_safe_in('parcela', 'SELECT parcela FROM system_cleaned WHERE reason NOTNULL')} FROM inclusion"
    ),
    "handback_in_eligible": "SELECT parcela, parcela IN (SELECT title_key FROM eligible) FROM handback",
    "handback_in_ledger": "SELECT parcela, parcela IN (SELECT title_key FROM titles) FROM handback",
    "age_drift": (
        f"SELECT protocolo, abs(aging - ({RUN_DATE} - dt_anuencia)) > 1 "
        f"FROM ({notary_sql.NOTARY_CLEAN}) WHERE reasons IS NULL"
    ),
}
_CHECK_RESULTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, count(*) AS checked, {count_where("offends")} AS violations,
               coalesce(list_sort(list_distinct(list(title) FILTER (WHERE offends))), []) AS offenders
        FROM ({query}) AS examined(title, offends)"""
    for name, query in _CHECKS.items()
)

VERIFY_OUTPUTS = f"""{instalment_sql.PIPELINE_CTES}
    SELECT check_name, checked, violations,
           concat(array_to_string(offenders[:5], ', '),
                  if(len(offenders) > 5, ' e mais ' || len(offenders) - 5 || '...', '')) AS sample_keys,
           violations = 0 AS passed
    FROM ({_CHECK_RESULTS})
"""


def _rates_query(
    creditor: str, ctes: str, key: str, is_usable: str, system_key: str
) -> str:
    return f"""FROM ({ctes}
        SELECT '{creditor}' AS credor, count(*) AS ledger_rows, {count_where(is_usable)} AS usable_rows,
               count(DISTINCT {key}) FILTER (WHERE {is_usable}) AS usable_keys,
               count(DISTINCT {key}) FILTER (WHERE {is_usable} AND {key} IN (SELECT {system_key} FROM held)) AS matched_keys
        FROM cleaned)"""


RECONCILIATION_RATES = f"""
    SELECT *, usable_rows::DOUBLE * 100 / nullif(ledger_rows, 0) AS percent_usable,
           matched_keys::DOUBLE * 100 / nullif(usable_keys, 0) AS percent_matched
    FROM ({_rates_query("INSTALMENT", instalment_sql.PIPELINE_CTES, "title_key", "outcome = 'valid'", "parcela")}
          UNION ALL {_rates_query("ERP", erp_sql.CTES, "title_key", "accepted", "title_key")}
          UNION ALL {_rates_query("NOTARY", notary_sql.steps(), "protocolo", "reasons IS NULL", "parcela")})
"""


def _unapplied_payments_query(
    creditor: str, ctes: str, payments_query: str, system_key: str, ledger_query: str
) -> str:
    system_query = f"SELECT {system_key} FROM held"
    return f"""FROM ({ctes}
        SELECT '{creditor}' AS credor, paid_key AS title_key, CASE
                   WHEN NOT {null_safe_in("paid_key", system_query)} THEN 'unknown_title'
                   WHEN paid_key IN ({system_query} WHERE status_titulo = 'Aberto') AND paid_key IN ({ledger_query})
                   THEN 'still_listed' END AS problem, count(*) AS payments, {total("paid")} AS amount
        FROM ({payments_query}) AS payment(paid_key, paid) GROUP BY paid_key) WHERE problem IS NOT NULL"""


_RECEIPTS = "SELECT title_key, valor_recebido FROM receipts"
_FEES = f"SELECT protocolo, valor_total_pago FROM ({NOTARY_FEES_INGEST})"

UNAPPLIED_PAYMENTS = f"""
    {_unapplied_payments_query("ERP", erp_sql.CTES, _RECEIPTS, "title_key", "SELECT title_key FROM titles")}
    UNION ALL {_unapplied_payments_query("NOTARY", notary_sql.steps(), _FEES, "parcela", "SELECT protocolo FROM accepted")}
"""

_RUN_KEYS = """
    SELECT 'clean' AS dataset, protocolo AS title FROM accepted
    UNION ALL SELECT 'inclusion', parcela FROM inclusion
    UNION ALL SELECT 'settlement', numero_doc FROM settlement WHERE route = 'baixa'
"""

COMPARE_RUNS = f"""
    WITH keyed AS (
        SELECT dataset, title, {count_where("is_current")} AS newer, {count_where("NOT is_current")} AS older
        FROM (
            SELECT *, true AS is_current FROM ({notary_sql.steps(notary_sql.LATEST_TEXT_BASE)} {_RUN_KEYS})
            UNION ALL SELECT *, false FROM ({notary_sql.steps()} {_RUN_KEYS})
        )
        GROUP BY ALL
        UNION ALL SELECT unnest(['clean', 'inclusion', 'settlement']), NULL, 0, 0
    )
    SELECT dataset, sum(newer)::BIGINT AS current_rows, sum(older)::BIGINT AS previous_rows,
           current_rows - previous_rows AS row_difference,
           count(title) FILTER (WHERE newer > 0 AND older > 0) AS keys_in_both,
           count(title) FILTER (WHERE older = 0) AS only_current, count(title) FILTER (WHERE newer = 0) AS only_previous
    FROM keyed GROUP BY dataset
"""
