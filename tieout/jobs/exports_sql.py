"""DuckDB SQL equivalents of the routing and export jobs."""

from tieout.functions.terms_sql import (
    RUN_DATE,
    fill_null_columns,
    format_amount,
    format_date,
    tidy,
)

ROUTE_BY_CAMPAIGN = """
    SELECT movement_id, CASE WHEN upper(campanha) LIKE '%COB%' THEN 'cobranca'
                             WHEN upper(campanha) LIKE '%REC%' THEN 'recuperacao' ELSE 'outros' END AS route
    FROM movements LEFT JOIN campaigns USING (campanha_cod)
"""


def _city_route_expr(start_anchor: str, end_anchor: str) -> str:
    return f"""CASE
        WHEN regexp_matches(city, '{start_anchor}(SAO PAULO|SP){end_anchor}') THEN 'sao_paulo'
        WHEN regexp_matches(city, '{start_anchor}(RIO DE JANEIRO|RJ){end_anchor}') THEN 'rio_janeiro'
        WHEN regexp_matches(city, '{start_anchor}(BELO HORIZONTE|BH){end_anchor}') THEN 'belo_horizonte'
        WHEN regexp_matches(city, '{start_anchor}(VILA|SUL){end_anchor}') THEN 'interior' ELSE 'outras_cidades' END"""


ROUTE_BY_FIELD = f"""
    SELECT row_id, {_city_route_expr("^", "$")} AS route_exact, {_city_route_expr("", "")} AS route_contains,
           {_city_route_expr("^", "")} AS route_prefix, {_city_route_expr("", "$")} AS route_suffix
    FROM (SELECT row_id, upper({tidy("cidade")}) AS city FROM notary_ledger)
"""

ROUTE_BY_DISTINCT_VALUE = f"""
    WITH routed AS (
        SELECT row_id, 'obra_' || coalesce(upper({tidy("empreendimento")}), 'NAN') AS route FROM instalment_ledger
    )
    SELECT * FROM routed WHERE route IN (SELECT route FROM routed GROUP BY route ORDER BY min(row_id) LIMIT 100)
"""

EXPORT_ROUND_TRIP = f"""
    SELECT movement_id, {RUN_DATE} AS run_date, if(campanha_cod = '004', 'judicial', 'extrajudicial') AS route,
           {fill_null_columns("numero_contrato", "parcela")}, {format_date("vencimento")} AS vencimento,
           {format_amount("valor")} AS valor, {fill_null_columns("observacao")}
    FROM movements
"""
