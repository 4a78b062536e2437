"""DuckDB SQL equivalents of the receipt streams' final output tables."""

from tieout.functions.terms_sql import count_where, tidy, total
from tieout.jobs.extraction_sql import FETCHED_RECEIPTS

DAILY_RECEIPTS = f"""
    SELECT data_recebimento, count(*) AS receipts, {total("valor_recebido")} AS received, {total("honorario")} AS fees,
           {count_where("fetched_at::DATE - data_recebimento > 7")} AS late_receipts
    FROM ({FETCHED_RECEIPTS}) WHERE data_recebimento IS NOT NULL GROUP BY data_recebimento
"""

RECEIPT_MATCHES = f"""
    SELECT page_id, record_no, movement_id, title_key, (data_recebimento - criado_em::DATE)::INTEGER AS days_to_receipt,
           valor_recebido
    FROM ({FETCHED_RECEIPTS}) JOIN movements ON {tidy("parcela")} = title_key
    WHERE credor = 'ERP' AND fetched_at BETWEEN criado_em AND criado_em + INTERVAL 180 DAYS
"""
