"""Brute-force implementations of the matching jobs, in DuckDB SQL."""

from tieout.functions.terms_sql import (
    digits,
    fold_case_and_accents,
    collapse_whitespace,
    tidy,
)
from tieout.jobs import instalment_sql

FIELD_MISMATCHES = f"""{instalment_sql.PIPELINE_CTES}
    SELECT title_key, row_id, movement_id, document IS DISTINCT FROM {digits("h.cpfcnpj_cliente")} AS document_differs,
           t.vencimento IS DISTINCT FROM h.vencimento AS due_differs,
           t.valor IS DISTINCT FROM h.valor AS amount_differs,
           (h.vencimento - t.vencimento)::INTEGER AS day_gap, (h.valor - t.valor)::DECIMAL(19,2) AS amount_gap
    FROM titles t JOIN held h ON h.parcela = title_key
    WHERE document_differs OR due_differs OR amount_differs
"""

REJECTED_KEY_REMATCH = f"""{instalment_sql.PIPELINE_CTES},
    pairs AS (
        SELECT movement_id, title_key, row_id, abs(t.vencimento - s.vencimento) AS days, abs(t.valor - s.valor) AS money
        FROM system_cleaned s
        LEFT JOIN (FROM titles WHERE title_key NOT IN (SELECT parcela FROM held)) t
          ON document = {digits("s.cpfcnpj_cliente")}
         AND abs(t.vencimento - s.vencimento) <= 31 AND abs(t.valor - s.valor) <= 50
        WHERE reason IN ('CHAVE_VAZIA', 'CHAVE_FORMATO_INVALIDO')
    )
    SELECT movement_id, count(title_key) AS candidates, first(title_key ORDER BY days, money, row_id) AS proposed_key,
           coalesce(bool_or(days = 0 AND money = 0), false) AS exact_match
    FROM pairs GROUP BY movement_id
"""

_NORMALIZED_NAME = fold_case_and_accents(collapse_whitespace(tidy("nome_razao_social")))

NEAR_EQUAL_NAMES = f"""
    WITH unknown AS (
        SELECT row_id, {_NORMALIZED_NAME} AS stated FROM instalment_ledger
        WHERE coalesce(length({digits("cpfcnpj_cliente")}), 0) NOT IN (11, 14) AND length(stated) >= 12
    ),
    known AS (SELECT person_id, {_NORMALIZED_NAME} AS held FROM persons WHERE length(held) >= 12)
    SELECT row_id, person_id, levenshtein(stated, held)::INTEGER AS distance
    FROM unknown JOIN known ON abs(length(stated) - length(held)) <= 2 AND levenshtein(stated, held) <= 2
"""
