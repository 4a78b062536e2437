"""DuckDB reference queries for the normalisation jobs."""

from tieout.functions.terms_sql import (
    age_in_days,
    amount,
    date,
    digits,
    fold_case_and_accents,
    mask,
    format_amount,
    format_date,
    collapse_whitespace,
    clean_columns,
    tidy,
    title_key,
    word,
)

BUILD_KEYS = f"""
    SELECT row_id, {title_key("numero_contrato", "parcela")} AS plain_key,
           {word("numero_contrato")} || '-' || {word("parcela")} AS composite_key,
           {word("numero_contrato", also="-")} AS column_key,
           {title_key("numero_contrato", "parcela", "||")} AS fallback_key
    FROM instalment_ledger
"""

PARSE_AMOUNTS = f"""
    SELECT row_id, amount, coalesce(amount, 0)::DECIMAL(18,2) AS amount_or_zero, {format_amount("amount")} AS amount_text
    FROM (SELECT row_id, {amount("valor")} AS amount FROM instalment_ledger)
"""

PARSE_DATES = f"""
    SELECT row_id, due_date, {format_date("due_date")} AS due_text, {age_in_days("due_date")} AS age_days
    FROM (SELECT row_id, {date("vencimento")} AS due_date FROM instalment_ledger)
"""

NORMALISE_DEBTORS = f"""
    SELECT person_id, coalesce({collapse_whitespace(tidy("nome_razao_social"))}, '') AS display_name,
           {fold_case_and_accents("display_name")} AS match_name, coalesce({digits("cpfcnpj_cliente")}, '') AS document,
           coalesce({mask("cpfcnpj_cliente")}, '') AS masked_document
    FROM persons
"""

CLEAN_CONTACT_COLUMNS = f"""
    WITH phones AS (
        SELECT row_id, {digits("tel_residencial")} AS tel_residencial, {digits("tel_comercial")} AS tel_comercial,
               {digits("tel_celular")} AS tel_celular
        FROM instalment_ledger
    ),
    chosen AS (
        SELECT *, coalesce(tel_residencial, tel_comercial, tel_celular) AS first_phone,
               if(length(first_phone) > 11 AND first_phone LIKE '55%', first_phone[3:], first_phone) AS domestic
        FROM phones
    )
    SELECT * EXCLUDE (domestic), coalesce(length(regexp_replace(domestic, '^0', '')) IN (10, 11), false) AS dialable
    FROM chosen
"""

UNION_LEDGERS = f"""
    SELECT 'INSTALMENT' AS credor, row_id, {title_key("numero_contrato", "parcela")} AS title_key,
           {digits("cpfcnpj_cliente")} AS document, {tidy("nome_razao_social")} AS nome,
           {date("vencimento")} AS vencimento, {amount("valor")} AS valor, {clean_columns("email")}, NULL AS cidade
    FROM instalment_ledger
    UNION ALL
    SELECT 'ERP', row_id, {title_key("num_venda", "id_parcela")}, {digits("cpf")}, {tidy("cliente")},
           {date("vencimento")}, {amount("valor_original")}, {clean_columns("email", "cidade")}
    FROM erp_ledger
    UNION ALL
    SELECT 'NOTARY', row_id, {tidy("protocolo")}, {digits("cpf_cnpj")}, {tidy("devedor")},
           {date("dt_anuencia")}, {amount("custas")}, NULL, {tidy("cidade")}
    FROM notary_ledger
"""
