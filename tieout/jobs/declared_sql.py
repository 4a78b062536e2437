"""DuckDB reference queries for the config-driven jobs."""

from tieout.functions.terms_sql import amount, date, digits, tidy, word

_ERP_COLUMNS = (
    "cliente cpf num_venda id_parcela vencimento valor_original valor_atualizado nome_empreendimento "
    "cnpj_empreendimento dsc_sit_venda tipo_pagto telefone email rua numero complemento cep cidade"
).split()
_ERP_REQUIRED = ("cpf", "num_venda", "id_parcela", "vencimento", "valor_atualizado")
_ERP_KEY = f"{word('num_venda')} || '-' || {word('id_parcela')}"

DECLARATIVE_RUN = f"""
    WITH client AS (
        SELECT {_ERP_KEY} AS title_key, 'novos' AS output_name, min(row_id) AS source_id
        FROM erp_ledger
        WHERE {" AND ".join(f"{tidy(name)} IS NOT NULL" for name in _ERP_REQUIRED)}
          AND coalesce(upper({tidy("tipo_pagto")}), '') NOT IN ('PERMUTA', 'FINANCIAMENTO FIXO')
        GROUP BY ALL
    ),
    held AS (
        SELECT {tidy("parcela")} AS title_key, 'baixas' AS output_name, min(movement_id) AS source_id
        FROM movements
        WHERE credor = 'ERP' AND status IN (0, 1) AND regexp_full_match(title_key, '[0-9]{{3,}}-[0-9]{{2,}}')
        GROUP BY ALL
    )
    SELECT *, '31/12/2025' AS data_carga, 'ERP' AS credor
    FROM (FROM client UNION ALL FROM held) QUALIFY count(*) OVER (PARTITION BY title_key) = 1
"""

DECLARATIVE_EXTENSIONS = f"""
    SELECT row_id, protocol || '/' || document AS title_key,
           length(document) IN (11, 14) AND replace(document, document[1], '') <> '' AS valid,
           CASE WHEN valid THEN if(length(document) = 14, 'company', 'person') END AS route,
           CASE WHEN valid THEN 'NOTARY' END AS origem
    FROM (
        SELECT row_id, {tidy("protocolo")} AS protocol, coalesce({digits("cpf_cnpj")}, '') AS document
        FROM notary_ledger
    )
    WHERE protocol IS NOT NULL
"""

GENERIC_CLEAN = f"""
    SELECT {_ERP_KEY} AS title_key, row_id, upper({tidy("cliente")}) AS nome_razao_social,
           upper({tidy("nome_empreendimento")}) AS empreendimento, coalesce({digits("cpf")}, '') AS cpfcnpj_cliente,
           regexp_replace(if(length(phone) > 11 AND phone LIKE '55%', phone[3:], phone), '^0', '') AS telefone,
           coalesce({amount("valor_atualizado")}, 0)::DECIMAL(18,2) AS valor, {date("vencimento")} AS vencimento
    FROM (SELECT *, coalesce({digits("telefone")}, '') AS phone FROM erp_ledger)
    WHERE coalesce({", ".join(map(tidy, _ERP_COLUMNS))}) IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY title_key)
"""
