"""DuckDB reference queries for the validation jobs."""

from tieout.functions.terms_sql import (
    RUN_DATE,
    null_safe_in,
    date,
    digits,
    fold_case_and_accents,
    tidy,
)

_LEDGER_TEXT_COLUMNS = (
    "cpfcnpj_cliente, nome_razao_social, numero_contrato, parcela, vencimento, valor, status_titulo, tipo_parcela, "
    "empreendimento, cnpj_credor, dt_baixa, valor_recebido, tel_residencial, tel_comercial, tel_celular, email, "
    "tipo_fluxo, observacao"
)

VALIDATOR_CHAIN = f"""
    SELECT row_id, failed_step IS NULL AS valid, failed_step,
           ['required', 'status', 'aging'][failed_step] AS failed_validator
    FROM (
        SELECT row_id, CASE
            WHEN ({tidy("cpfcnpj_cliente")} || {tidy("numero_contrato")} || {tidy("parcela")}) IS NULL THEN 1
            WHEN coalesce(upper({tidy("status_titulo")}), '') NOT IN ('ABERTO', 'EM ABERTO') THEN 2
            WHEN {RUN_DATE} - {date("vencimento")} < 90 THEN 3 END AS failed_step
        FROM instalment_ledger
    )
"""

VALIDATE_DATES = f"""
    SELECT row_id, due AS vencimento, coalesce({RUN_DATE} - due BETWEEN 90 AND 1800, true) AS in_age_window,
           coalesce(due BETWEEN '2023-01-01' AND {RUN_DATE}, false) AS in_bounds,
           coalesce(year(due) BETWEEN 1900 AND 2100, false) AS in_years
    FROM (SELECT row_id, {date("vencimento")} AS due FROM instalment_ledger)
"""


def _in_lookup_table(column: str, table: str) -> str:
    return null_safe_in(
        f"upper({tidy('cpf')})", f"SELECT upper({tidy(column)}) FROM {table}"
    )


VALIDATE_LISTS = f"""
    SELECT row_id, NOT {_in_lookup_table("cpf_cnpj", "blocklist")} AS passes_blocklist,
           {_in_lookup_table("cpfcnpj_cliente", "persons")} AS passes_allowlist,
           if({_in_lookup_table("cpf_cnpj", "lawsuits")}, 'judicial', 'extrajudicial') AS route
    FROM erp_ledger
"""

VALIDATE_PATTERNS = rf"""
    SELECT movement_id, regexp_matches(written, '^\d\d\d+-\d\d+') AS starts_ok,
           regexp_full_match(written, '\d\d\d+-\d\d+') AS whole_ok,
           regexp_matches(written, '\d\d\d-\d\d') AS contains_ok,
           length(written) >= 2 AND NOT regexp_matches(written, ',|-|^\d\d/\d\d/\d\d\d\d') AS protocol_ok,
           coalesce(length({digits("cpfcnpj_cliente")}) IN (11, 14), false) AS document_ok
    FROM (SELECT *, coalesce(parcela, '') AS written FROM movements) LEFT JOIN persons USING (person_id)
"""

VALIDATE_CAMPAIGNS = rf"""
    SELECT movement_id,
           regexp_matches(title, 'COB\.|COBRANCA|ERP') AND NOT regexp_matches(title, 'RECUPERA|000041-')
           AS passes_terms,
           {fold_case_and_accents("title")} LIKE '%COBRANCA%' AS has_term, title IN ('000041 - ERP', '000041-ERP', 'ERP 41') AS in_set
    FROM (
        SELECT movement_id, coalesce(upper({tidy("campanha")}), '') AS title
        FROM movements LEFT JOIN campaigns USING (campanha_cod)
    )
"""

VALIDATE_STATUS_AND_TYPE = f"""
    SELECT row_id, upper(status) IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER') AS status_open,
           status IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER') AS status_open_cased,
           {fold_case_and_accents("status")} NOT IN ('DISTRATADO', 'SUSPENSAO JUDICIAL') AS status_not_excluded,
           kind NOT IN ('PERMUTA', 'FINANCIAMENTO FIXO') AS type_not_excluded,
           kind LIKE '%MEN%' AND kind NOT LIKE '%FIXO%' AS type_contains,
           kind LIKE 'ENT%' OR kind LIKE 'INTER%' AS type_starts
    FROM (
        SELECT row_id, coalesce({tidy("dsc_sit_venda")}, '') AS status,
               coalesce(upper({tidy("tipo_pagto")}), '') AS kind
        FROM erp_ledger
    )
"""

VALIDATE_LINE_BREAKS = rf"""
    SELECT row_id, broken > 0 AS has_linebreak, broken::INTEGER AS broken_columns,
           regexp_replace(nome_razao_social, '[\r\n]+', ' ', 'g') AS nome_razao_social,
           regexp_replace(observacao, '[\r\n]+', ' ', 'g') AS observacao
    FROM (
        SELECT *, len(list_filter([{_LEDGER_TEXT_COLUMNS}], lambda cell: regexp_matches(cell, '[\r\n]'))) AS broken
        FROM instalment_ledger
    )
"""
