"""Debtor graph queries using recursive CTEs, in DuckDB SQL."""

from tieout.functions.terms_sql import digits, tidy

CODEBTOR_GROUPS = f"""
    WITH RECURSIVE ties AS (
        SELECT DISTINCT {digits("cpf_cnpj")} AS document, {tidy("protocolo")} AS protocol FROM notary_ledger
        WHERE protocol IS NOT NULL AND length(document) IN (11, 14) AND replace(document, document[1], '') <> ''
    ),
    reach(document, origin) AS (
        SELECT document, document FROM ties
        UNION
        SELECT other.document, origin
        FROM reach JOIN ties own USING (document) JOIN ties other USING (protocol) WHERE origin < other.document
    ),
    members AS (SELECT document, min(origin) AS group_id FROM reach GROUP BY document),
    sizes AS (
        SELECT group_id, count(DISTINCT document) AS group_size, count(DISTINCT protocol) AS group_protocols
        FROM members JOIN ties USING (document) GROUP BY group_id
    )
    SELECT document, group_id, group_size, group_protocols FROM members JOIN sizes USING (group_id)
"""

LITIGATION_REACH = f"""
    WITH RECURSIVE debtors AS (
        SELECT * FROM (
            SELECT {digits("cpfcnpj_cliente")} AS document, [tel_residencial, tel_comercial, tel_celular] AS phones,
                   email
            FROM instalment_ledger
            UNION ALL SELECT {digits("cpf")}, [telefone], email FROM erp_ledger
        )
        WHERE length(document) IN (11, 14)
    ),
    holdings AS (
        SELECT document, {digits("phone")} AS contact FROM (SELECT document, unnest(phones) AS phone FROM debtors)
        WHERE length(contact) IN (10, 11)
        UNION SELECT document, lower({tidy("email")}) FROM debtors WHERE email LIKE '%@%'
    ),
    ties AS (SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY contact) <= 10),
    reach(document, hops, nearest_sued) USING KEY (document) AS (
        SELECT DISTINCT document, 0, document FROM debtors WHERE document IN (SELECT {digits("cpf_cnpj")} FROM lawsuits)
        UNION ALL
        SELECT other.document, min(hops) + 1, min(nearest_sued)
        FROM reach JOIN ties own USING (document) JOIN ties other USING (contact)
        WHERE other.document NOT IN (SELECT document FROM recurring.reach)
        GROUP BY other.document
    )
    SELECT * FROM reach
"""
