"""Synthetic test data: a few titles per creditor, each exercising a specific path through the reconciliation."""

import json
from datetime import date, datetime
from decimal import Decimal

from tieout.sources.notary_files import FIELDS

ANA = "111.222.333-01"
BRUNO = "111.222.333-02"
CARLA = "111.222.333-03"
DELTA = "11.222.333/0001-04"
OVERDUE = "02/10/2025"
RECENT = "03/10/2025"
FUTURE = "01/01/2030"
NOON = datetime(2025, 12, 31, 12)


def instalment(key, document=ANA, due=OVERDUE, status="EM ABERTO", **overrides):
    contract, number = key.split("-")
    title = dict(
        cpfcnpj_cliente=document,
        numero_contrato=contract,
        parcela=number,
        vencimento=due,
    )
    return (
        title
        | dict(valor="1.000,5", status_titulo=status, tipo_parcela="itbi")
        | overrides
    )


def sale(key, document=ANA, status="VENCIDO", **overrides):
    contract, number = key.split("-")
    return (
        dict(cpf=document, num_venda=contract, id_parcela=number, dsc_sit_venda=status)
        | overrides
    )


def protest(protocol, document=ANA, consent="01/01/2025", **overrides):
    fields = dict(
        protocolo=protocol, cpf_cnpj=document, dt_anuencia=consent, custas="R$ 9,9"
    )
    return fields | dict(data_extracao="2025-12-28") | overrides


def movement(creditor, key, person=1, status=0, **overrides):
    campaign = {"INSTALMENT": "011", "ERP": "041", "NOTARY": "058"}[creditor]
    title = dict(
        credor=creditor,
        parcela=key,
        person_id=person,
        status=status,
        origem="I",
        campanha_cod=campaign,
    )
    return (
        title
        | dict(numero_contrato="1", vencimento=date(2025, 1, 2), valor=Decimal("10.00"))
        | overrides
    )


def receipt(key, amount):
    contract, number = key.split("-")
    payment = dict(HONORARIO_BAIXADO=1, DATA_BAIXA="2025-03-04", VALOR_RECEBIDO=amount)
    return dict(NUM_VENDA=contract, ID_PARCELA=number) | payment


PROTESTS = [
    protest("10", consent="01/01/2010"),
    protest("10", DELTA.replace(".", ""), "01/01/2009"),
    protest("10", None, "01/01/2025"),
    protest("11", BRUNO, "01/01/2010"),
    protest("11", BRUNO, None, devedor="Two\nlines"),
    protest("12", CARLA),
    protest("13"),
]

TABLES = dict(
    persons=[
        dict(cpfcnpj_cliente=document, nome_razao_social="Name")
        for document in (ANA, BRUNO, CARLA)
    ],
    campaigns=[
        dict(campanha_cod=code, campanha=name)
        for code, name in {
            "011": "Cobrança",
            "012": "Other",
            "041": "000041 - ERP",
            "078": "000078",
        }.items()
    ],
    lawsuits=[
        dict(
            grupo_empresarial="instalment",
            numero_cnj="1",
            cpf_cnpj=BRUNO.replace(".", ""),
        )
    ],
    blocklist=[dict(cpf_cnpj=CARLA.replace("-", ""), fonte="list")],
    instalment_ledger=[
        instalment("1-1", tel_celular="(31) 99999-0000", email="ana@example.com"),
        instalment("1-2", due=FUTURE, valor="isento"),
        instalment("1-2", status="BAIXADO"),
        instalment("1-3", status="BAIXADO", dt_baixa="2025-05-06", valor_recebido="7"),
        instalment("1-4", tipo_parcela="PERMUTA"),
        instalment("2-1", BRUNO, due="31/02/2025"),
        instalment("2-1", BRUNO),
        instalment("3-1", CARLA),
        instalment("4-1", DELTA, due=RECENT),
    ],
    erp_ledger=[
        sale("100-01", telefone="123", email="Ana@example.com"),
        sale("100-02", telefone="(1) 23", email="no mail"),
        sale("100-03", tipo_pagto="Permuta"),
        sale("100-04", status="DISTRATADO"),
        sale("100-05"),
        sale("100-05", None),
    ],
    receipt_pages=[
        dict(
            fetched_at=NOON,
            body=json.dumps([receipt("200-01", 4), receipt("200-01", 6)]),
        ),
        dict(fetched_at=NOON, body="<html>"),
    ],
    notary_ledger=PROTESTS,
    notary_lines=[
        dict(
            file_name="old.txt",
            received_at=datetime(2025, 12, 24),
            raw_line="99;;01/01/2025;;;;;;;;",
        ),
        dict(file_name="new.txt", received_at=NOON, raw_line="cut;short"),
        *(
            dict(
                file_name="new.txt",
                received_at=NOON,
                raw_line=";".join(row.get(name) or "" for name in FIELDS),
            )
            for row in PROTESTS
        ),
    ],
    notary_fees=[
        dict(protocolo="2.0", vr_pago_custas_postergadas=amount_paid)
        for amount_paid in ("1,50", "2.500")
    ],
    movements=[
        movement("INSTALMENT", "1-1"),
        movement("INSTALMENT", " 1-3"),
        movement("INSTALMENT", "1-4"),
        movement("INSTALMENT", "9-9", person=2, campanha_cod="012"),
        movement("INSTALMENT", "8-8"),
        movement("INSTALMENT", "8-8", status=1),
        movement("ERP", "100-04"),
        movement("ERP", "200-01"),
        movement("ERP", "200-02"),
        movement("ERP", "300-01", person=2),
        movement("ERP", "AC1-01", person=2),
        movement("NOTARY", "13"),
        movement("NOTARY", "20"),
        movement("NOTARY", "21"),
        movement(
            "NOTARY", "1,2-3", person=3, campanha_cod="078", vencimento=date(1753, 1, 1)
        ),
    ],
)
