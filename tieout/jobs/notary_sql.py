"""DuckDB SQL equivalents of the notary jobs."""

from tieout.functions.terms_sql import (
    age_in_days,
    null_safe_in,
    amount,
    count_where,
    date,
    digits,
    mask,
    fill_null_columns,
    format_amount,
    format_date,
    collapse_whitespace,
    clean_columns,
    tidy,
    total,
    trim,
)
from tieout.jobs.extraction_sql import NOTARY_FEES_INGEST, SYSTEM_EXTRACT

_FIELDS = "protocolo vr_titulo dt_anuencia devedor endereco cidade cep cpf_cnpj intimado custas credor".split()
_HEADERS = "Protocolo VrTitulo DtAnuencia Devedor Endereco Cidade Cep CpfCnpj Intimado Custas Credor".split()
_BOOLEAN_PATTERN = r"(?i)(^|[^\pL\pN_])(true|false|verdadeiro|falso)($|[^\pL\pN_])"
_DOCUMENT_PATTERN = r"\d{3}\.\d{3}\.\d{3}-\d{2}|\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}"
_FEE_PATTERN = r"R\$ *[\d.,]+"

NOTARY_TEXT_INGEST = f"""
    WITH headers AS (
        SELECT file_name, min(line_id) AS header_id, arg_min(raw_line, line_id) AS heading
        FROM notary_lines GROUP BY file_name HAVING heading LIKE '%Protocolo%'
    ),
    cuts AS (
        SELECT *, list_transform({_HEADERS}, lambda h: instr(heading, h)) || [length(heading) + 1] AS cut FROM headers
    ),
    split AS (
        SELECT line_id, file_name, CASE
            WHEN raw_line LIKE '%;%' THEN list_transform(
                regexp_extract_all(';' || raw_line, ';("(?:[^"]|"")*"?|[^;]*)', 1),
                lambda c: if(c LIKE '"%', replace(regexp_replace(c, '^"|"$', '', 'g'), '""', '"'), c))
            WHEN heading NOT LIKE '%;%' AND list_min(cut) > 0
                THEN list_transform(range(1, 12), lambda i: raw_line[cut[i]:cut[i + 1] - 1]) END AS raw_cells
        FROM notary_lines LEFT JOIN cuts USING (file_name)
        WHERE line_id IS DISTINCT FROM header_id AND {trim("raw_line")} <> ''
    ),
    trimmed AS (SELECT *, list_transform(raw_cells, lambda c: nullif({collapse_whitespace("c")}, '')) AS cells FROM split)
    SELECT line_id, file_name,
           CASE WHEN cells IS NULL THEN 'formato_nao_reconhecido' WHEN len(cells) <> 11 THEN 'colunas_incompletas'
                WHEN cells[1] IS NULL THEN 'protocolo_vazio' END AS reason,
           {", ".join(f"if(reason IS NULL, cells[{index}], NULL) AS {name}" for index, name in enumerate(_FIELDS, 1))}
    FROM trimmed
"""

_REPAIRED_BASE = rf"""
    WITH good AS (
        SELECT *, list_count([intimado, cpf_cnpj, custas]) AS filled FROM ({NOTARY_TEXT_INGEST}) WHERE reason IS NULL
    ),
    with_flag AS (
        SELECT * REPLACE (coalesce(intimado, nullif(regexp_extract(credor, '{_BOOLEAN_PATTERN}', 2), '')) AS intimado,
                          if(intimado IS NULL, regexp_replace(credor, '{_BOOLEAN_PATTERN}', '\1\3'), credor) AS credor)
        FROM good
    ),
    with_document AS (
        SELECT * REPLACE (coalesce(cpf_cnpj, nullif(regexp_extract(credor, '{_DOCUMENT_PATTERN}'), '')) AS cpf_cnpj,
                          if(cpf_cnpj IS NULL, regexp_replace(credor, '{_DOCUMENT_PATTERN}', ''), credor) AS credor)
        FROM with_flag
    ),
    with_fee AS (
        SELECT * REPLACE (coalesce(custas, nullif(regexp_extract(credor, '{_FEE_PATTERN}'), '')) AS custas,
                          if(custas IS NULL, regexp_replace(credor, '{_FEE_PATTERN}', ''), credor) AS credor)
        FROM with_document
    )
    SELECT line_id, protocolo, vr_titulo,
           dt_anuencia || CASE WHEN regexp_full_match(dt_anuencia, '\d\d/\d\d/\d\d\d\d') THEN ' 00:00:00'
                               WHEN regexp_full_match(dt_anuencia, '\d\d/\d\d/\d\d\d\d \d\d:\d\d') THEN ':00'
                               ELSE '' END AS dt_anuencia,
           devedor, endereco, cidade, if(length({digits("cep")}) = 8, {digits("cep")}, cep) AS cep, cpf_cnpj,
           CASE WHEN lower(intimado) IN ('true', 'verdadeiro') THEN 'True'
                WHEN lower(intimado) IN ('false', 'falso') THEN 'False' ELSE intimado END AS intimado,
           nullif(replace(replace(upper(custas), 'R$', ''), ' ', ''), '') AS custas,
           nullif({collapse_whitespace("credor")}, '') AS credor,
           (list_count([intimado, cpf_cnpj, custas]) - filled)::INTEGER AS repaired, received_at::DATE AS data_extracao
    FROM with_fee JOIN notary_lines USING (line_id)
"""

NOTARY_FIELD_REPAIR = (
    f"SELECT * EXCLUDE (vr_titulo, endereco, cidade) FROM ({_REPAIRED_BASE})"
)

LATEST_TEXT_BASE = f"""
    SELECT line_id AS row_id, {", ".join(_FIELDS)}, data_extracao::VARCHAR AS data_extracao
    FROM ({_REPAIRED_BASE}) WHERE data_extracao = (SELECT max(received_at)::DATE FROM notary_lines)
"""

_LINE_BREAK_CHECKS = ", ".join(
    rf"if(regexp_matches({tidy(name)}, '[\r\n]'), 'Quebra de linha na coluna ''{name}''', NULL)"
    for name in (*_FIELDS, "data_extracao")
)


def steps(base_query: str = "SELECT * FROM notary_ledger") -> str:
    """Build the reconciliation steps over ``base_query`` as common table expressions (CTEs)."""
    return rf"""
    WITH typed AS (
        SELECT row_id, {clean_columns("protocolo", "devedor", "custas", "credor", "data_extracao")},
               {mask("cpf_cnpj")} AS cpf_cnpj, {date("dt_anuencia")} AS consent,
               nullif(concat_ws('; ', CASE WHEN {tidy("dt_anuencia")} IS NULL THEN 'DtAnuencia vazia/nula'
                                           WHEN consent IS NULL THEN 'DtAnuencia com formato invalido'
                                           WHEN year(consent) < 1900 THEN 'DtAnuencia anterior a 1900' END,
                                {_LINE_BREAK_CHECKS}), '') AS reasons
        FROM ({base_query})
    ),
    aged AS (SELECT *, if(reasons IS NULL, {age_in_days("consent")}, NULL) AS aging FROM typed),
    cleaned AS (
        SELECT *, min(aging) OVER protest <= 1800 AND max(aging) OVER protest > 1800 AS mixed,
               CASE WHEN reasons IS NULL THEN if(min(aging) OVER protest <= 1800, 'Campanha 58', 'Campanha 94') END
               AS campanha
        FROM aged WINDOW protest AS (PARTITION BY protocolo)
    ),
    accepted AS (
        SELECT *, row_number() OVER debtors AS place, first_value(cpf_cnpj) OVER debtors AS documento_referencia
        FROM cleaned WHERE reasons IS NULL
        WINDOW debtors AS (
            PARTITION BY protocolo
            ORDER BY CASE length(cpf_cnpj) WHEN 18 THEN 0 WHEN 14 THEN 1 ELSE 2 END, consent DESC, row_id
        )
    ),
    extracted AS (
        SELECT movement_id, {clean_columns("parcela", "cpfcnpj_cliente", "nome_razao_social", "campanha")}, vencimento, valor,
               status_titulo
        FROM ({SYSTEM_EXTRACT}) WHERE credor = 'NOTARY'
    ),
    system_cleaned AS (
        SELECT movement_id, nullif(concat_ws('; ',
                   if(parcela IS NULL, 'PARCELA vazia', NULL),
                   if(parcela LIKE '%,%', 'PARCELA contem virgula', NULL),
                   if(regexp_matches(parcela, '^\d\d/\d\d/\d\d\d\d'), 'PARCELA parece data', NULL),
                   if(parcela LIKE '%-%', 'PARCELA contem hifen', NULL),
                   if(regexp_full_match(parcela, '\d'), 'PARCELA muito curta', NULL),
                   if(vencimento IS NULL, 'VENCIMENTO vazio', NULL),
                   if(year(vencimento) < 1900, 'VENCIMENTO ano inconsistente', NULL)), '') AS reasons,
               * EXCLUDE (movement_id)
        FROM extracted
    ),
    held AS (SELECT * FROM system_cleaned WHERE reasons IS NULL),
    pending AS (SELECT * FROM accepted WHERE protocolo IS NOT NULL AND protocolo NOT IN (SELECT parcela FROM held)),
    special AS (
        SELECT {digits("cpfcnpj_cliente")} AS document FROM extracted
        WHERE status_titulo = 'Aberto' AND campanha LIKE '%78%' AND length(document) IN (11, 14)
    ),
    inclusion AS (
        SELECT if({null_safe_in(digits("cpf_cnpj"), "SELECT document FROM special")}, 'Campanha 78', campanha) AS campanha,
               coalesce(cpf_cnpj, '') AS cpfcnpj_cliente, coalesce(devedor, '') AS nome_razao_social,
               {format_amount(amount("custas"))} AS valor, '' AS id_negociador, '33.333.333/3333-33' AS cnpj_credor,
               protocolo AS parcela, {format_date("consent")} AS vencimento, coalesce(credor, '') AS observacao_contrato,
               protocolo AS numero_contrato
        FROM pending WHERE place = 1
    ),
    codebtors AS (
        SELECT row_id, protocolo, cpf_cnpj, devedor, consent AS dt_anuencia, documento_referencia,
               CASE length(cpf_cnpj) WHEN 18 THEN 'CNPJ_DUPLICADO' WHEN 14 THEN 'CPF_ADICIONAL'
                    ELSE 'DOCUMENTO_ADICIONAL' END AS tipo_enriquecimento
        FROM pending WHERE place > 1
    ),
    exported AS (
        SELECT {date("data_extracao")} AS exported_on FROM accepted
        WHERE exported_on IS NOT NULL ORDER BY row_id LIMIT 1
    ),
    settlement AS (
        SELECT if(valor_total_pago IS NULL, 'checagem', 'baixa') AS route, movement_id,
               {fill_null_columns("nome_razao_social", "cpfcnpj_cliente")}, '33.333.333/3333-33' AS cnpj_credor,
               parcela AS numero_doc, {format_amount("valor")} AS valor,
               {format_date("vencimento", "%Y-%m-%d")} AS vencimento,
               '2' AS status_acordo, (SELECT exported_on::VARCHAR FROM exported) AS dt_pagamento,
               {format_amount("valor_total_pago")} AS valor_recebido
        FROM held LEFT JOIN ({NOTARY_FEES_INGEST}) ON protocolo = parcela
        WHERE status_titulo = 'Aberto' AND NOT {null_safe_in("parcela", "SELECT protocolo FROM accepted")}
    )
    """


NOTARY_CLEAN = f"""{steps()}
    SELECT row_id, reasons, protocolo, cpf_cnpj, consent AS dt_anuencia, aging, campanha FROM cleaned
"""
NOTARY_SYSTEM_CLEAN = f"{steps()} SELECT * FROM system_cleaned"
NOTARY_INCLUSION = f"{steps()} SELECT * FROM inclusion"
NOTARY_CODEBTORS = f"{steps()} SELECT * FROM codebtors"
NOTARY_SETTLEMENT = f"{steps()} SELECT * FROM settlement"

CAMPAIGN_SUMMARY = f"""{steps()}
    SELECT campanha, count(*) AS row_count, {count_where("place = 1")} AS protocols,
           {count_where("mixed AND place = 1")} AS mixed_protocols, {count_where("mixed")} AS mixed_rows,
           {total(amount("custas"))} AS total_custas
    FROM accepted GROUP BY campanha
"""

NOTARY_FULL_RUN = f"""{steps(LATEST_TEXT_BASE)}
    SELECT stage, bucket, count(*) AS row_count
    FROM (
        SELECT 'clean' AS stage, if(reasons IS NULL, 'accepted', 'rejected') AS bucket FROM cleaned
        UNION ALL SELECT 'system_clean', if(reasons IS NULL, 'accepted', 'rejected') FROM system_cleaned
        UNION ALL SELECT 'inclusion', campanha FROM inclusion
        UNION ALL SELECT 'codebtors', tipo_enriquecimento FROM codebtors
        UNION ALL SELECT 'settlement', route FROM settlement
    )
    GROUP BY ALL
"""
