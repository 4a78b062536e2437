"""DuckDB SQL implementations of the portfolio reports."""

from tieout.functions.terms_sql import (
    RUN_DATE,
    age_in_days,
    null_safe_in,
    date,
    digits,
    clean_columns,
    tidy,
    total,
)
from tieout.jobs import erp_sql

_OPEN_TITLES = f"""
    SELECT *, {digits("cpfcnpj_cliente")} AS document FROM movements JOIN persons USING (person_id)
    WHERE status = 0 AND length(document) IN (11, 14)
"""

DEBTOR_AGEING = f"""
    SELECT cpfcnpj_cliente, count(*) AS titles, count(*) - count(due) AS undated_titles,
           max({age_in_days("due")}) AS oldest_age,
           coalesce(oldest_age >= 90, false) AS critical, if(critical, count(due), 0) AS kept_titles,
           kept_titles < titles AS reported_removed
    FROM (
        SELECT {clean_columns("cpfcnpj_cliente")}, {date("vencimento")} AS due FROM instalment_ledger
        WHERE upper({tidy("status_titulo")}) = 'EM ABERTO'
    )
    WHERE cpfcnpj_cliente IS NOT NULL GROUP BY cpfcnpj_cliente
"""

DEBTOR_EXPOSURE = f"""
    SELECT document, count(*) AS titles, count(DISTINCT credor) AS creditors, {total("valor")} AS open_amount,
           {total(f"if(vencimento < {RUN_DATE}, valor, 0)")} AS overdue_amount, max({age_in_days("vencimento")}) AS oldest_age,
           {null_safe_in("document", f"SELECT {digits('cpf_cnpj')} FROM blocklist")} AS blocked,
           {null_safe_in("document", f"SELECT {digits('cpf_cnpj')} FROM lawsuits")} AS sued
    FROM ({_OPEN_TITLES}) GROUP BY document
"""

AGEING_REPORT = f"""
    SELECT ['cell', 'credor', 'band', 'total'][grouping(creditor, age_band) + 1] AS grain,
           coalesce(creditor, 'ALL') AS credor, coalesce(age_band, 'ALL') AS band, count(*) AS titles,
           count(DISTINCT person_id) AS debtors, {total("valor")} AS amount
    FROM (
        SELECT person_id, valor, coalesce(credor, 'UNKNOWN') AS creditor, {RUN_DATE} - vencimento AS overdue, CASE
            WHEN overdue > 1800 THEN 'over_1800' WHEN overdue > 365 THEN '366-1800' WHEN overdue >= 90 THEN '90-365'
            WHEN overdue > 0 THEN '1-89' WHEN overdue <= 0 THEN 'not_due' ELSE 'undated' END AS age_band
        FROM movements WHERE status = 0
    )
    GROUP BY CUBE (creditor, age_band)
"""

TOP_DEBTORS = f"""
    SELECT campanha_cod, row_number() OVER (PARTITION BY campanha_cod ORDER BY amount DESC, document)::INTEGER AS place,
           document, titles, amount, amount::DOUBLE / sum(amount) OVER (PARTITION BY campanha_cod)::DOUBLE AS share
    FROM (
        SELECT campanha_cod, document, count(*) AS titles, {total("valor")} AS amount FROM ({_OPEN_TITLES})
        WHERE campanha_cod IS NOT NULL AND valor > 0 AND vencimento < {RUN_DATE} GROUP BY ALL
    )
    QUALIFY place <= 20
"""

RECOVERY_COHORTS = f"""
    WITH placed AS (
        SELECT *, date_trunc('month', criado_em)::DATE AS cohort_month, unnest(range(13))::INTEGER AS months_after
        FROM movements WHERE credor IS NOT NULL AND criado_em IS NOT NULL AND valor > 0
    ),
    followed AS (SELECT *, last_day(cohort_month + to_months(months_after)) AS month_end FROM placed)
    SELECT credor, cohort_month, months_after, count(*) AS titles, {total("valor")} AS placed_amount,
           count(*) FILTER (WHERE status = 1 AND dt_baixa <= month_end) AS settled_titles,
           {total("if(status = 1 AND dt_baixa <= month_end, valor, 0)")} AS settled_amount,
           settled_amount::DOUBLE / placed_amount::DOUBLE AS recovery_rate
    FROM followed WHERE month_end <= {RUN_DATE} GROUP BY credor, cohort_month, months_after
"""

RECEIPT_BALANCES = f"""{erp_sql.CTES}
    SELECT title_key, valor, count(valor_recebido) AS receipts, {total("valor_recebido")} AS received,
           max(data_recebimento) AS last_received, (valor - received)::DECIMAL(28,2) AS balance,
           CASE WHEN count(valor_recebido) = 0 THEN 'unpaid' WHEN balance > 0 THEN 'partial'
                WHEN balance < 0 THEN 'overpaid' ELSE 'paid' END AS payment_state
    FROM held LEFT JOIN (FROM receipts WHERE valor_recebido IS NOT NULL) USING (title_key)
    GROUP BY title_key, valor
"""
