"""Open balance reconciliation by cause, in DuckDB SQL."""

from tieout.functions.terms_sql import amount, count_where, total
from tieout.jobs import erp_sql, instalment_sql, notary_sql


def _causes_query(
    creditor: str, ctes: str, ledger_query: str, key: str, is_accepted: str
) -> str:
    """Build one creditor's cause query. ``ledger_query`` must select each title's key, amount and open flag."""
    is_open = "status_titulo = 'Aberto'"
    return f"""SELECT '{creditor}' AS credor, * FROM ({ctes}
        SELECT CASE WHEN owed AND held_titles > 0 THEN if(coalesce(due, 0) = held_sum, 'agreed', 'amount_differs')
                    WHEN owed THEN if(held_titles IS NULL, 'missing_in_system', 'closed_in_system')
                    WHEN held_titles > 0 THEN if(stated_key IS NULL, 'missing_in_ledger', 'closed_in_ledger')
               END AS cause,
               if(owed, 1, 0) AS stated_titles, held_titles, if(owed, due, 0) AS stated_sum, held_sum
        FROM ({ledger_query}) AS stated(stated_key, due, owed)
        FULL JOIN (SELECT {key} AS held_key, {count_where(is_open)} AS held_titles,
                          {total(f"if({is_open}, valor, 0)")} AS held_sum
                   FROM held GROUP BY ALL) ON stated_key = held_key
        UNION ALL SELECT 'system_rejected', 0, 1, 0, valor FROM system_cleaned WHERE {is_open} AND NOT ({is_accepted}))"""


_INSTALMENTS = "SELECT title_key, valor, upper(status_titulo) = 'EM ABERTO' FROM titles"
_SALES = f"SELECT title_key, {amount('valor_parcela')}, title_key IN (SELECT title_key FROM owed) FROM titles"
_PROTESTS = f"SELECT protocolo, {amount('custas')}, true FROM accepted WHERE place = 1 AND protocolo IS NOT NULL"

BALANCE_RECONCILIATION = f"""
    SELECT credor, cause, sum(stated_titles)::BIGINT AS ledger_titles,
           coalesce(sum(held_titles), 0)::BIGINT AS system_titles, {total("stated_sum")} AS ledger_amount,
           {total("held_sum")} AS system_amount, (ledger_amount - system_amount)::DECIMAL(28,2) AS difference
    FROM ({_causes_query("INSTALMENT", instalment_sql.PIPELINE_CTES, _INSTALMENTS, "parcela", "reason IS NULL")}
          UNION ALL {_causes_query("ERP", erp_sql.CTES, _SALES, "title_key", "accepted")}
          UNION ALL {_causes_query("NOTARY", notary_sql.steps(), _PROTESTS, "parcela", "reasons IS NULL")})
    WHERE cause IS NOT NULL GROUP BY credor, cause
"""
