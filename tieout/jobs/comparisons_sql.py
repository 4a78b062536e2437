"""DuckDB reference queries for the jobs that compare raw ledgers with the collection system."""

from tieout.functions.terms_sql import (
    null_safe_in,
    count_where,
    digits,
    tidy,
    title_key,
)

GENERIC_DIFF = f"""
    WITH keyed AS (
        SELECT 'INSTALMENT' AS credor, {title_key("numero_contrato", "parcela")} AS written, true AS is_client
        FROM instalment_ledger
        UNION ALL SELECT 'ERP', {title_key("num_venda", "id_parcela")}, true FROM erp_ledger
                  WHERE coalesce(upper({tidy("tipo_pagto")}), '') NOT IN ('PERMUTA', 'FINANCIAMENTO FIXO')
        UNION ALL SELECT 'NOTARY', {tidy("protocolo")}, true FROM notary_ledger
        UNION ALL SELECT credor, {tidy("parcela")}, false FROM movements WHERE credor IN ('INSTALMENT', 'ERP', 'NOTARY')
    )
    SELECT credor, lower(written) AS title_key,
           CASE WHEN bool_and(is_client) THEN 'client_only' WHEN bool_or(is_client) THEN 'both' ELSE 'system_only' END
           AS side, {count_where("is_client")} AS client_rows, {count_where("NOT is_client")} AS system_rows
    FROM keyed WHERE written IS NOT NULL GROUP BY ALL
"""

NULL_SAFE_DIFFERENCE = f"""
    SELECT * FROM (
        SELECT 'client' AS side, row_id AS source_id, {tidy("protocolo")} AS title_key FROM notary_ledger
        UNION ALL SELECT 'system', movement_id, {tidy("parcela")} FROM movements WHERE credor = 'NOTARY'
    )
    QUALIFY count(DISTINCT side) OVER (PARTITION BY title_key) = 1
"""

LATEST_STATUS_LOOKUP = f"""
    SELECT row_id, title_key, movement_id,
           CASE status WHEN 0 THEN 'Aberto' WHEN 1 THEN 'Liquidado' ELSE '' END AS system_status, dt_baixa
    FROM (SELECT row_id, {title_key("numero_contrato", "parcela")} AS title_key FROM instalment_ledger)
    LEFT JOIN (
        SELECT *, {tidy("parcela")} AS held_key FROM movements WHERE credor = 'INSTALMENT' AND status IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY held_key ORDER BY dt_baixa DESC NULLS LAST, movement_id) = 1
    ) ON held_key = title_key
"""


def _integrity_query(creditor: str, table: str, first_key: str, second_key: str) -> str:
    return f"""
        SELECT '{creditor}' AS credor, count(*) AS row_count,
               count(*) - count(DISTINCT [{first_key}, {second_key}]) AS duplicate_rows,
               {count_where(f"{first_key} IS NULL OR {second_key} IS NULL")} AS null_key_rows,
               (SELECT count(*) FROM movements m WHERE m.credor = '{creditor}' AND status IN (0, 1)) AS system_rows
        FROM {table}"""


INTEGRITY_CHECK = f"""
    SELECT *, if(row_count = system_rows, 'TAMANHOS_IGUAIS', 'TAMANHOS_DIFERENTES') AS size_check
    FROM ({_integrity_query("INSTALMENT", "instalment_ledger", "numero_contrato", "parcela")}
          UNION ALL {_integrity_query("ERP", "erp_ledger", "num_venda", "id_parcela")}
          UNION ALL {_integrity_query("NOTARY", "notary_ledger", "protocolo", "protocolo")})
"""

PRESENCE_CHECKLIST = f"""
    SELECT count(*) AS entries, {count_where("code = 0 AND NOT in_a")} AS missing_in_a,
           {count_where("code = 1 AND NOT in_b")} AS missing_in_b,
           {count_where("code <> 0 AND in_a")} AS unexpected_in_a,
           {count_where("code <> 1 AND in_b")} AS unexpected_in_b
    FROM (
        SELECT coalesce(status, -1) AS code,
               {null_safe_in(f"lower({tidy('parcela')})", f"SELECT lower({tidy('protocolo')}) FROM notary_ledger")} AS in_a,
               {null_safe_in(tidy("parcela"), f"SELECT {digits('protocolo')} FROM notary_fees")} AS in_b
        FROM movements WHERE credor = 'NOTARY'
    )
"""
