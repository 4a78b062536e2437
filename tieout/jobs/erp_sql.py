"""DuckDB SQL equivalents of the ERP creditor's jobs."""

from tieout.functions.terms_sql import (
    null_safe_in,
    digits,
    fold_case_and_accents,
    fill_null_columns,
    format_amount,
    format_date,
    clean_columns,
    tidy,
    title_key,
)
from tieout.jobs.extraction_sql import (
    ERP_TITLES,
    OPEN_AGREEMENTS,
    RECEIPTS_INGEST,
    route,
)
from tieout.jobs.instalment_sql import build_funnel_query

# The steps of the reconciliation, as common table expressions.
CTES = f"""
    WITH renamed AS (
        SELECT row_id, {title_key("num_venda", "id_parcela")} AS title_key, {tidy("num_venda")} AS contrato,
               {tidy("id_parcela")} AS parcela, {tidy("cpf")} AS cpf_cnpj, {tidy("cliente")} AS nome_razao_social,
               {tidy("vencimento")} AS data_vencimento, {tidy("valor_original")} AS valor_parcela,
               {clean_columns("tipo_pagto", "dsc_sit_venda", "telefone", "email")},
               {clean_columns("nome_empreendimento", "cnpj_empreendimento")}
        FROM erp_ledger
    ),
    cleaned AS (
        SELECT *, contrato IS NOT NULL AND parcela IS NOT NULL AND cpf_cnpj IS NOT NULL
                  AND count(*) OVER (PARTITION BY title_key) = 1 AS accepted
        FROM renamed
    ),
    titles AS (SELECT * FROM cleaned WHERE accepted),
    extracted AS (
        SELECT {tidy("parcela")} AS title_key, {clean_columns("numero_contrato")}, {tidy("cpfcnpj_cliente")} AS cpf_cnpj,
               {clean_columns("nome_razao_social", "campanha")}, vencimento, valor, {clean_columns("status_titulo", "tipo_parcela")}
        FROM ({ERP_TITLES})
    ),
    system_cleaned AS (
        SELECT coalesce(regexp_full_match(title_key, '[0-9]{{3,}}-[0-9]{{2,}}'), false)
               AND count(*) OVER (PARTITION BY title_key) = 1 AND numero_contrato IS NOT NULL
               AND vencimento IS NOT NULL AND valor IS NOT NULL AND cpf_cnpj IS NOT NULL AS accepted, *
        FROM extracted
    ),
    held AS (SELECT * FROM system_cleaned WHERE accepted),
    held_open AS (SELECT * FROM held WHERE status_titulo = 'Aberto'),
    receipts AS ({RECEIPTS_INGEST}),
    collected AS (SELECT * FROM titles WHERE upper(coalesce(tipo_pagto, '')) NOT IN ('PERMUTA', 'FINANCIAMENTO FIXO')),
    missing AS (SELECT * FROM collected ANTI JOIN held USING (title_key)),
    inclusion AS (
        SELECT {route("cpf_cnpj", "ERP")}, cpf_cnpj AS cpfcnpj_cliente, {fill_null_columns("nome_razao_social")},
               contrato AS numero_contrato, title_key AS parcela, missing.parcela AS observacao_parcela,
               coalesce(data_vencimento, '') AS vencimento, coalesce(valor_parcela, '') AS valor,
               coalesce(nome_empreendimento, '') AS empreendimento, {fill_null_columns("cnpj_empreendimento")},
               coalesce(upper(tipo_pagto), '') AS tipo_parcela, '22.222.222/2222-22' AS cnpj_credor
        FROM missing
    ),
    main_campaign AS (SELECT * FROM held_open WHERE upper(campanha) IN ('000041 - ERP', '000041-ERP', 'ERP 41')),
    gone AS (SELECT * FROM main_campaign ANTI JOIN titles USING (title_key)),
    agreed AS (SELECT {digits("cpfcnpj_cliente")} AS document FROM ({OPEN_AGREEMENTS})),
    departed AS (SELECT * FROM gone WHERE NOT {null_safe_in(digits("cpf_cnpj"), "SELECT document FROM agreed")}),
    settlement AS (
        SELECT if(data_recebimento IS NULL OR valor_recebido IS NULL, 'sem_recebimento', 'com_recebimento') AS route,
               '22.222.222/2222-22' AS cnpj_credor, cpf_cnpj AS cpfcnpj_cliente, {fill_null_columns("nome_razao_social")},
               title_key AS numero_doc, {format_date("vencimento")} AS vencimento, {format_amount("valor")} AS valor,
               '2' AS status_acordo, {format_date("data_recebimento")} AS dt_pagamento,
               {format_amount("valor_recebido")} AS valor_recebido
        FROM departed LEFT JOIN receipts USING (title_key)
    ),
    any_campaign AS (SELECT * FROM held_open WHERE {fold_case_and_accents("campanha")} LIKE '%ERP%'),
    owed AS (SELECT * FROM titles WHERE upper(dsc_sit_venda) IN ('ABERTO', 'EM ABERTO', 'VENCIDO', 'A VENCER')),
    not_owed AS (SELECT * FROM any_campaign ANTI JOIN owed USING (title_key)),
    withdrawn AS (SELECT * FROM not_owed ANTI JOIN receipts USING (title_key)),
    handback AS (
        SELECT {route("cpf_cnpj", "ERP")}, '22.222.222/2222-22' AS cnpj_credor, cpf_cnpj AS cpfcnpj_cliente,
               {fill_null_columns("nome_razao_social")}, title_key AS parcela, {format_date("vencimento")} AS vencimento,
               {format_amount("valor")} AS valor, coalesce(upper(tipo_parcela), '') AS tipo_parcela,
               '31/12/2025' AS data_devolucao, '98' AS status
        FROM withdrawn
    ),
    offered AS (
        SELECT row_id, cpf_cnpj, nome_razao_social, {digits("telefone")} AS phone, '' AS mail FROM missing
        WHERE phone IS NOT NULL
        UNION ALL SELECT row_id, cpf_cnpj, nome_razao_social, '', email FROM missing WHERE email LIKE '%@%'
    ),
    contacts AS (
        SELECT cpf_cnpj AS cpfcnpj_cliente, phone AS telefone, mail AS email, 'Base - 31/12/2025' AS observacao,
               coalesce(nome_razao_social, '') AS nome, '1' AS telefone_principal
        FROM offered QUALIFY row_number() OVER (PARTITION BY cpf_cnpj, phone, lower(mail) ORDER BY row_id) = 1
    )
"""

ERP_CLEAN = f"""{CTES}
    SELECT row_id, accepted, title_key, contrato, parcela, cpf_cnpj, nome_razao_social, data_vencimento, valor_parcela,
           tipo_pagto
    FROM cleaned
"""
ERP_SYSTEM_CLEAN = f"{CTES} SELECT * FROM system_cleaned"
ERP_INCLUSION = f"{CTES} SELECT * FROM inclusion"
ERP_SETTLEMENT = f"{CTES} SELECT * FROM settlement"
ERP_HANDBACK = f"{CTES} SELECT * FROM handback"
ERP_CONTACTS = f"{CTES} SELECT * FROM contacts"

ERP_FUNNELS = CTES + build_funnel_query(
    inclusion=dict(cleaned="titles", types="collected", not_in_system="missing"),
    settlement=dict(
        cleaned="held",
        open="held_open",
        campaign="main_campaign",
        not_in_ledger="gone",
        no_agreement="departed",
    ),
    handback=dict(
        cleaned="held",
        open="held_open",
        campaign="any_campaign",
        not_owed="not_owed",
        not_paid="withdrawn",
    ),
)

ERP_HANDBACK_CONFLICTS = f"""{CTES}
    SELECT * FROM (
        SELECT title_key, cpf_cnpj AS cpfcnpj_cliente, valor,
               title_key IN (SELECT title_key FROM departed) AS also_settled,
               {null_safe_in(digits("cpf_cnpj"), "SELECT document FROM agreed")} AS under_agreement,
               title_key IN (SELECT title_key FROM cleaned WHERE NOT accepted) AS rejected_in_ledger
        FROM withdrawn
    )
    WHERE also_settled OR under_agreement OR rejected_in_ledger
"""

ERP_FULL_RUN = f"""{CTES}
    SELECT stage, bucket, count(*) AS row_count
    FROM (
        SELECT 'clean' AS stage, if(accepted, 'accepted', 'rejected') AS bucket FROM cleaned
        UNION ALL SELECT 'system_clean', if(accepted, 'accepted', 'rejected') FROM system_cleaned
        UNION ALL SELECT 'inclusion', route FROM inclusion
        UNION ALL SELECT 'settlement', route FROM settlement
        UNION ALL SELECT 'handback', route FROM handback
        UNION ALL SELECT 'contacts', if(telefone = '', 'mail', 'phone') FROM contacts
    )
    GROUP BY ALL
"""
