"""Debtor master records, in DuckDB SQL."""

from tieout.functions.terms_sql import (
    digits,
    fold_case_and_accents,
    collapse_whitespace,
    tidy,
)

DEBTOR_MASTER = f"""
    WITH mentions AS (
        SELECT origin, person_id, {digits("written")} AS document, {fold_case_and_accents(collapse_whitespace(tidy("spelt")))} AS name
        FROM (
            SELECT 'system' AS origin, person_id, cpfcnpj_cliente AS written, nome_razao_social AS spelt FROM persons
            UNION ALL SELECT 'instalment', NULL, cpfcnpj_cliente, nome_razao_social FROM instalment_ledger
            UNION ALL SELECT 'erp', NULL, cpf, cliente FROM erp_ledger
            UNION ALL SELECT 'notary', NULL, cpf_cnpj, devedor FROM notary_ledger
        )
        WHERE length(document) IN (11, 14) AND document <> repeat(document[1], length(document))
    ),
    chosen AS (
        SELECT document, name AS master_name FROM mentions WHERE name IS NOT NULL GROUP BY document, name
        QUALIFY row_number() OVER (PARTITION BY document ORDER BY count(DISTINCT origin) DESC, count(*) DESC, name) = 1
    )
    SELECT document, min(person_id) AS person_id, count(person_id) AS registrations,
           count(DISTINCT nullif(origin, 'system'))::INTEGER AS creditors, master_name,
           count(DISTINCT name) AS name_variants
    FROM mentions LEFT JOIN chosen USING (document) GROUP BY document, master_name
"""
