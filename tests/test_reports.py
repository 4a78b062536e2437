"""Tests for the report jobs on a small synthetic dataset, with expected values calculated by hand."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.helpers import bag, write_tables
from tests.scenario import (
    ANA,
    BRUNO,
    CARLA,
    DELTA,
    NOON,
    instalment,
    movement,
    protest,
    receipt,
    sale,
)
from tieout.catalog import discover_jobs

ANA_DIGITS = "11122233301"
BRUNO_DIGITS = "11122233302"
DELTA_DIGITS = "11222333000104"
NOVEMBER = datetime(2025, 11, 20)
DUE = date(2025, 10, 2)

TABLES = dict(
    persons=[
        dict(cpfcnpj_cliente=ANA, nome_razao_social="Ana  Sá"),
        dict(cpfcnpj_cliente=BRUNO),
        dict(cpfcnpj_cliente=ANA_DIGITS, nome_razao_social="Anna"),
        dict(cpfcnpj_cliente="111.111.111-11", nome_razao_social="Placeholder"),
    ],
    campaigns=[dict(campanha_cod="041", campanha="ERP 41")],
    blocklist=[
        dict(cpf_cnpj=ANA_DIGITS, fonte="list"),
        dict(cpf_cnpj=CARLA, fonte="list"),
    ],
    lawsuits=[dict(cpf_cnpj=BRUNO)] * 2,
    instalment_ledger=[
        instalment(
            "1-1",
            valor="10",
            nome_razao_social="ANNA",
            tel_comercial="+55 (31) 3333-0000",
            tel_celular="9",
        ),
        instalment("1-1", valor="99", nome_razao_social="anna", tel_celular="9"),
        instalment("1-2", BRUNO, valor="25", email="b@example.com"),
        instalment("1-3", valor="30", status="BAIXADO"),
        instalment("1-4", due="never"),
    ],
    erp_ledger=[
        sale("100-01", cliente="ANA SA", valor_original="7,5"),
        sale("100-09", tipo_pagto="PERMUTA"),
    ],
    notary_ledger=[
        protest("10", devedor="ana sá", cidade=" Ipê "),
        protest("10", DELTA, "01/01/2010", custas="2"),
        protest("11", None, "01/01/2010", custas="isento"),
    ],
    notary_fees=[
        dict(protocolo="1.0", vr_pago_custas_postergadas="3"),
        dict(protocolo="77", vr_pago_cancelamento="1"),
    ],
    receipt_pages=[
        dict(
            fetched_at=NOON,
            body=json.dumps(
                [receipt("100-01", 12), receipt("100-01", -2), receipt("100-02", 4)]
            ),
        ),
        dict(fetched_at=NOON, body=json.dumps([receipt("999-01", 5)] * 2)),
    ],
    movements=[
        movement("INSTALMENT", "1-1", vencimento=DUE),
        movement(
            "INSTALMENT", "1-2", 3, vencimento=date(2025, 10, 5), valor=Decimal(20)
        ),
        movement("INSTALMENT", "1-3", 2, vencimento=DUE, valor=Decimal(30)),
        movement("INSTALMENT", "1-4", status=1, dt_baixa=date(2025, 1, 1)),
        movement("INSTALMENT", "1-4", status=1, dt_baixa=date(2025, 2, 1)),
        movement(
            "ERP", "100-01", status=1, criado_em=NOVEMBER, dt_baixa=date(2025, 12, 31)
        ),
        movement(
            "ERP",
            "100-02",
            criado_em=NOVEMBER,
            valor=Decimal(30),
            vencimento=date(2025, 12, 31),
        ),
        movement("NOTARY", "10", 4, valor=Decimal(2)),
        movement("NOTARY", "1,2", 4, vencimento=None),
    ],
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("reports"), **TABLES)


def test_debtor_master_merges_duplicate_person_into_first_record(
    spark, data_dir, tmp_path
):
    discover_jobs()["debtor_master"](spark, data_dir, str(tmp_path))
    assert bag(spark.read.parquet(str(tmp_path / "debtor_master/merges"))) == bag(
        [(3, 1)]
    )
