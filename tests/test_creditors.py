"""End-to-end tests of each creditor's pipeline on a small scenario: output files, reports, options and checks."""

import codecs
import shutil
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests import scenario
from tests.helpers import (
    bag,
    read_csv_column,
    make_df,
    read_csv,
    run_concurrently,
    read_stage_counts,
    write_tables,
)
from tests.scenario import ANA, BRUNO, DELTA
from tieout import cli
from tieout.errors import ConsistencyCheckError, ConfigError, InputError
from tieout.jobs import erp, instalment, notary
from tieout.jobs.staging import Run
from tieout.plans import erp as erp_plans
from tieout.plans import notary as notary_plans
from tieout.plans.erp import ErpRules
from tieout.plans.instalment import ELIGIBILITY_FILTERS, InstalmentRules
from tieout.plans.notary import NotaryRules

SETTLEMENT_HEADER = (
    "NOME CLIENTE;CPF/CNPJ CLIENTE;CNPJ CREDOR;NUMERO DOC;VALOR DA PARCELA;DT. VENCIMENTO;STATUS ACORDO;"
    "DT. PAGAMENTO;VALOR RECEBIDO"
)
HANDBACK_HEADER = "CNPJ CREDOR;CPFCNPJ CLIENTE;NOME / RAZAO SOCIAL;PARCELA;VENCIMENTO;VALOR;TIPO PARCELA;DATA DEVOLUCAO;STATUS"
CONTACTS_HEADER = "CPFCNPJ CLIENTE;TELEFONE;EMAIL;OBSERVACAO;NOME;TELEFONE PRINCIPAL"


@pytest.fixture(scope="module")
def output(spark, scenario_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("output")
    futures = run_concurrently(
        {
            name: partial(job, spark, scenario_dir, str(output_dir))
            for name, job in cli.FULL_RUNS.items()
        }
    )
    for future in futures.values():
        future.result()
    return output_dir


def lines(folder) -> list[str]:
    """Return the header of a CSV dataset followed by its records in file order."""
    header, records = read_csv(folder)
    return [header, *(";".join(record.values()) for record in records)]


def removed(counts) -> dict[str, int]:
    return {step["step"]: step["removed"] for step in counts["steps"]}


def test_instalment_rejects_and_duplicates_are_written_separately(output):
    header, [rejected] = read_csv(output / "instalment/clean/rejected")
    assert header.startswith("reasons;")
    assert (rejected["reasons"], rejected["vencimento_unreadable"]) == (
        "VENCIMENTO_INVALIDO",
        "31/02/2025",
    )
    assert read_csv_column(output / "instalment/clean/duplicates", "row_id") == [
        "2",
        "3",
    ]
    assert (
        read_csv_column(output / "instalment/system_clean/rejected", "reason")
        == ["PARCELA_DUPLICADA"] * 2
    )
    assert read_stage_counts(output / "instalment")["clean"] == {
        "rows": 9,
        "valid": 7,
        "duplicate": 1,
        "rejected": 1,
    }


def test_instalment_inclusion_and_contacts(output):
    assert lines(output / "instalment/inclusion/import/route=extrajudicial") == [
        "CPFCNPJ CLIENTE;NOME / RAZAO SOCIAL;NUMERO CONTRATO;PARCELA;OBSERVACAO PARCELA;VENCIMENTO;VALOR;"
        "EMPREENDIMENTO;TIPO PARCELA;CNPJ CREDOR",
        f"{ANA};;1;1-2;2;2030-01-01;isento;;ITBI;11.111.111/1111-11",
    ]
    assert read_csv_column(
        output / "instalment/inclusion/import/route=judicial", "VALOR"
    ) == ["1000,50"]
    assert removed(
        read_stage_counts(output / "instalment")["eligible"]
    ) == dict.fromkeys(ELIGIBILITY_FILTERS, 1)
    assert lines(output / "instalment/contacts/import") == [
        CONTACTS_HEADER,
        f"{ANA};31999990000;;Base - 31/12/2025;;1",
        f"{ANA};;ana@example.com;Base - 31/12/2025;;1",
    ]


def test_instalment_settlement_and_handback_are_disjoint(output):
    expected_settlement = [
        SETTLEMENT_HEADER,
        f";{ANA};11.111.111/1111-11;1-3;1000,50;02/10/2025;2;06/05/2025;7,00",
    ]
    assert (
        lines(output / "instalment/settlement/import/route=extrajudicial")
        == expected_settlement
    )
    assert lines(output / "instalment/settlement/import_all") == expected_settlement
    assert sorted(
        read_csv_column(output / "instalment/handback/import_all", "PARCELA")
    ) == ["1-4", "9-9"]
    assert lines(output / "instalment/handback/import/route=judicial") == [
        HANDBACK_HEADER,
        f"11.111.111/1111-11;{BRUNO};Name;9-9;02/01/2025;10,00;;31/12/2025;98",
    ]
    assert (
        removed(read_stage_counts(output / "instalment")["uncollectable"])[
            "not_settled"
        ]
        == 1
    )


@pytest.mark.parametrize(
    "off, admitted", list(zip(ELIGIBILITY_FILTERS, ["1-3", "1-4", "4-1", "3-1"]))
)
def test_each_eligibility_filter_can_be_disabled(spark, scenario_dir, off, admitted):
    rules = InstalmentRules(
        filters=tuple(name for name in ELIGIBILITY_FILTERS if name != off)
    )
    eligible_df = Run(spark, "test", scenario_dir, rules=rules).result(
        instalment.ELIGIBLE
    )
    assert bag(eligible_df.select("title_key")) == bag(["1-1", "1-2", "2-1", admitted])


def test_instalment_rule_overrides(spark, scenario_dir):
    rules = InstalmentRules(
        blocked_documents=(ANA,), handback_campaign_terms=("COBRANCA",)
    )
    handback_df = Run(spark, "test", scenario_dir, rules=rules).result(
        instalment.UNCOLLECTABLE
    )
    assert bag(handback_df.select("parcela")) == bag(["1-1", "1-3", "1-4"])
    strict_run = Run(
        spark, "test", scenario_dir, rules=InstalmentRules(reject_blank_type=True)
    )
    assert (
        strict_run.result(instalment.SYSTEM_CLEAN)
        .filter("reason = 'TIPO_PARCELA_VAZIO'")
        .count()
        == 4
    )
    with pytest.raises(ConfigError):
        InstalmentRules(filters=("aging",))


def test_erp_output_files_and_counts(output):
    assert sorted(
        read_csv_column(output / "erp/inclusion/import/route=extrajudicial", "PARCELA")
    ) == ["100-01", "100-02"]
    assert sorted(lines(output / "erp/settlement/import/route=com_recebimento")) == [
        f"22.222.222/2222-22;{ANA};Name;200-01;02/01/2025;10,00;2;04/03/2025;4,00",
        f"22.222.222/2222-22;{ANA};Name;200-01;02/01/2025;10,00;2;04/03/2025;6,00",
        "CNPJ CREDOR;CPF/CNPJ CLIENTE;NOME CLIENTE;NUMERO DOC;DT. VENCIMENTO;VALOR DA PARCELA;STATUS ACORDO;"
        "DT. PAGAMENTO;VALOR RECEBIDO",
    ]
    assert read_csv_column(
        output / "erp/settlement/import/route=sem_recebimento", "NUMERO DOC"
    ) == ["200-02"]
    handback_keys = read_csv_column(
        output / "erp/handback/import/route=extrajudicial", "PARCELA"
    )
    assert sorted(handback_keys) == ["100-04", "200-02", "300-01"]
    assert read_csv_column(output / "erp/receipts/unreadable_pages", "page_id") == ["2"]
    counts = read_stage_counts(output / "erp")
    assert (
        removed(counts["departed"])["no_agreement"]
        == removed(counts["withdrawn"])["not_paid"]
        == 1
    )
    assert counts["settlement"] == {"rows": 3, "receipts_found": 2}
    assert counts["contacts"] == {
        "rows": 2,
        "phones": 1,
        "mails": 1,
        "discarded": 1,
        "deduplicated": 1,
    }


def test_reports_erp_handback_conflicts(spark, scenario_dir):
    conflicts_df = erp.erp_handback_conflicts(spark, scenario_dir).drop(
        "cpfcnpj_cliente", "valor"
    )
    assert bag(conflicts_df) == bag(
        [("200-02", True, False, False), ("300-01", False, True, False)]
    )


def test_payments_can_be_summed_per_title(spark, scenario_dir):
    erp_df = Run(spark, "test", scenario_dir, rules=ErpRules(sum_receipts=True)).result(
        erp.SETTLEMENT
    )
    assert bag(erp_df.select("numero_doc", "valor_recebido")) == bag(
        [("200-01", "10,00"), ("200-02", "")]
    )
    notary_df = Run(
        spark, "test", scenario_dir, rules=NotaryRules(sum_payments=True)
    ).result(notary.SETTLEMENT)
    assert bag(notary_df.select("numero_doc", "valor_recebido")) == bag(
        [("20", "2501,50"), ("21", "")]
    )


def test_erp_contact_deduplication_key_is_configurable(spark):
    schema = "row_id long, cpf_cnpj string, nome_razao_social string, contrato string, telefone string"
    contacts_df = make_df(
        spark,
        schema,
        [
            (1, ANA, "A", "10", "12"),
            (2, ANA, "B", "10", "1-2"),
            (3, ANA, "C", "20", "12"),
        ],
    )

    def get_contact_names(rules: ErpRules):
        valid_df = erp_plans.validate_contacts(contacts_df, rules).survivors
        return bag(
            erp_plans.to_erp_contact_layout(valid_df, date(2025, 12, 31), rules).select(
                "nome"
            )
        )

    assert get_contact_names(ErpRules()) == bag(["A"])
    assert get_contact_names(
        ErpRules(contacts_once_per=("cpf_cnpj", "contrato"))
    ) == bag(["A", "C"])
    with pytest.raises(InputError, match="cidade"):
        get_contact_names(ErpRules(contacts_once_per=("cidade",)))


def test_erp_system_supports_composite_key(spark):
    extract_df = make_df(
        spark, "numero_contrato string, parcela string", [("123", " 45"), ("123", "x")]
    )
    rules = ErpRules(
        system_key_columns=("numero_contrato", "parcela"), system_required_values=()
    )
    cleaned_df = erp_plans.clean_system(extract_df, rules).select(
        "title_key", "accepted"
    )
    assert bag(cleaned_df) == bag([("123-45", True), ("123-x", False)])
    with pytest.raises(InputError, match="valor_recebido"):
        erp_plans.to_settlement_layout(
            extract_df, make_df(spark, "title_key string, data_recebimento date", [])
        )


def test_notary_output_files_and_counts(output):
    assert lines(output / "notary/delivery/quarantine")[1:] == [
        "new.txt;2;colunas_incompletas;cut;short"
    ]
    assert lines(output / "notary/inclusion/import/campanha=Campanha 58") == [
        "CPFCNPJ CLIENTE;NOME / RAZAO SOCIAL;VALOR;ID NEGOCIADOR;CNPJ CREDOR;PARCELA;VENCIMENTO;OBSERVACAO CONTRATO;"
        "NUMERO CONTRATO",
        f"{DELTA};;9,90;;33.333.333/3333-33;10;01/01/2009;;10",
    ]
    assert read_csv_column(
        output / "notary/inclusion/import/campanha=Campanha 94", "PARCELA"
    ) == ["11"]
    assert read_csv_column(
        output / "notary/inclusion/import/campanha=Campanha 78", "PARCELA"
    ) == ["12"]
    assert (
        read_csv_column(output / "notary/codebtors/codebtors", "documento_referencia")
        == [DELTA] * 2
    )
    assert read_csv(output / "notary/settlement/import")[0] == SETTLEMENT_HEADER
    assert sorted(
        read_csv_column(output / "notary/settlement/import", "VALOR RECEBIDO")
    ) == ["1,50", "2500,00"]
    assert read_csv_column(output / "notary/settlement/to_check", "reason") == [
        "Sem match na base custas"
    ]
    counts = read_stage_counts(output / "notary")
    assert (
        counts["system_clean"]["key_faults"],
        counts["system_clean"]["date_faults"],
    ) == (1, 1)
    assert counts["inclusion"]["moved_to_special"] == 1


def test_single_notary_stage_runs_on_base_table(spark, scenario_dir, tmp_path):
    summary = notary.notary_full_run(
        spark, scenario_dir, str(tmp_path), rules=NotaryRules(), stage="clean"
    )
    assert bag(summary) == bag([("clean", "accepted", 6), ("clean", "rejected", 1)])
    expected_reasons = "DtAnuencia vazia/nula; Quebra de linha na coluna 'devedor'"
    assert read_csv_column(tmp_path / "notary/clean/rejected", "reasons") == [
        expected_reasons
    ]


def test_repairs_notary_text_files_in_directory(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/protests.txt").write_text(
        f"7;1,00;01/02/2020;;;;;;;;Banco {ANA}\r\n\r\nno protest\r\n"
    )
    assert (
        notary.notary_field_repair(
            spark, "", str(tmp_path), text_dir=str(tmp_path / "in")
        ).count()
        == 1
    )
    header, [record] = read_csv(tmp_path / "notary_repaired/base")
    assert (header.count(";"), record["CpfCnpj"], record["Credor"]) == (
        11,
        ANA,
        "Banco",
    )


def test_notary_clean_system_handles_string_dates_and_missing_columns(spark):
    extract_df = make_df(
        spark, "vencimento string", ["01/02/2020", "01/02/0203", "31/02/2020", " "]
    )
    assert [
        row.reasons.removeprefix("PARCELA vazia")
        for row in notary_plans.clean_system(extract_df).collect()
    ] == [
        "",
        "; VENCIMENTO ano inconsistente; VENCIMENTO formato invalido",
        "; VENCIMENTO formato invalido",
        "; VENCIMENTO vazio",
    ]


def test_extraction_date_is_first_parseable_value(spark):
    base_df = make_df(
        spark,
        "row_id long, data_extracao string",
        [(3, "01/01/2020"), (1, "soon"), (2, "2025-12-28")],
    )
    assert notary_plans.get_extraction_date(base_df) == date(2025, 12, 28)
    with pytest.raises(InputError):
        notary_plans.get_extraction_date(base_df.drop("data_extracao"))


def test_inconsistent_inclusion_fails_before_writing_files(
    spark, scenario_dir, tmp_path
):
    run = Run(spark, "test", scenario_dir, str(tmp_path), rules=InstalmentRules())
    lossy_stage = replace(
        instalment.INCLUSION,
        plan=lambda run: make_df(spark, "route string, parcela string", [("x", "1-2")]),
    )
    with pytest.raises(ConsistencyCheckError, match="'2-1'"):
        run.execute(lossy_stage)
    assert not (tmp_path / "test/inclusion/import").exists()
    assert read_stage_counts(tmp_path / "test") == {}


def test_cli_resume_reuses_outputs_and_prints_summary(
    spark, scenario_dir, output, capsys
):
    files_before = sorted(output.glob("erp/*/rows/**/part-*"))
    args = [
        "run",
        "erp",
        "--data",
        scenario_dir,
        "--output",
        str(output),
        "--run-date",
        "2025-12-31",
        "--resume",
    ]
    assert cli.main(args) == 0
    assert "com_recebimento" in capsys.readouterr().out
    assert sorted(output.glob("erp/*/rows/**/part-*")) == files_before


def test_import_files_start_with_byte_order_mark(output):
    files = list(output.glob("*/*/import*/**/part-*"))
    assert len(files) > 10 and all(
        path.read_bytes().startswith(codecs.BOM_UTF8) for path in files
    )


def test_single_job_invalidates_only_downstream_stages(
    spark, scenario_dir, output, tmp_path
):
    shutil.copytree(output / "instalment", tmp_path / "instalment")
    instalment.instalment_system_clean(spark, scenario_dir, str(tmp_path))
    unaffected_stages = {
        "system_extract",
        "litigation_list",
        "blocklist",
        "clean",
        "eligible",
    }
    assert read_stage_counts(tmp_path / "instalment").keys() == {
        *unaffected_stages,
        "system_clean",
    }
    outdated_stages = {
        path.parent.parent.name
        for path in tmp_path.glob("instalment/*/import/_OUTDATED")
    }
    assert outdated_stages == {"inclusion", "contacts", "settlement", "handback"}


def replace_in_files(folder, old, new):
    """Replace text in a dataset's part files to simulate a manual edit before import."""
    for path in folder.glob("**/part-*"):
        path.write_text(path.read_text().replace(old, new))
        path.with_name(f".{path.name}.crc").unlink()


def test_handback_excludes_titles_in_edited_settlement_files(
    spark, scenario_dir, output, tmp_path
):
    shutil.copytree(output / "instalment", tmp_path / "instalment")
    replace_in_files(tmp_path / "instalment/settlement/import", ";1-3;", ";9-9;")
    handback_df = instalment.instalment_handback(spark, scenario_dir, str(tmp_path))
    assert bag(handback_df.select("parcela")) == bag(["1-3", "1-4"])
    assert (
        read_stage_counts(tmp_path / "instalment").keys()
        == read_stage_counts(output / "instalment").keys()
    )


@pytest.mark.parametrize("column", ["valor", "tipo_parcela"])
def test_missing_column_fails_run_before_writing_output(spark, tmp_path, column):
    data_dir = write_tables(tmp_path / "data", **scenario.TABLES)
    ledger_path = tmp_path / "data/instalment_ledger.parquet"
    pq.write_table(pq.read_table(ledger_path).drop([column]), ledger_path)
    args = [
        "run",
        "instalment",
        "--data",
        data_dir,
        "--output",
        str(tmp_path / "out"),
        "--run-date",
        "2025-12-31",
    ]
    assert cli.main(args) == 1
    assert not (tmp_path / "out").exists()


def test_empty_inclusion_writes_header_only(spark, tmp_path):
    assert (
        instalment.instalment_inclusion(
            spark, write_tables(tmp_path / "data"), str(tmp_path)
        ).count()
        == 0
    )
    header, records = read_csv(tmp_path / "instalment/inclusion/import")
    assert (header.split(";")[0], records) == ("CPFCNPJ CLIENTE", [])
