"""DuckDB SQL equivalents of the notary streams' final output tables."""

from tieout.functions.terms_sql import count_where
from tieout.jobs.notary_sql import NOTARY_TEXT_INGEST, steps

FILE_QUALITY = f"""
    SELECT file_name, count(line_id) - count(reason) AS good_lines,
           {count_where("reason = 'formato_nao_reconhecido'")} AS unrecognised,
           {count_where("reason = 'colunas_incompletas'")} AS incomplete,
           {count_where("reason = 'protocolo_vazio'")} AS no_protocol, count(DISTINCT protocolo) AS protocols,
           good_lines = 0 OR count(reason) * 50 > count(line_id) AS alert
    FROM (SELECT DISTINCT file_name FROM notary_lines) LEFT JOIN ({NOTARY_TEXT_INGEST}) USING (file_name)
    GROUP BY file_name
"""

PROTOCOL_CAMPAIGNS = f"""{steps()}
    SELECT protocolo, count(*) OVER (PARTITION BY protocolo) AS row_count, campanha, row_id AS principal_row_id,
           cpf_cnpj
    FROM accepted WHERE protocolo IS NOT NULL QUALIFY place = 1
"""
