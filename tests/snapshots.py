"""Pure-Python reference implementations that compute the expected output of the jobs on emailed archives."""

import csv
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import groupby, pairwise

COLUMNS = (
    "cpfcnpj_cliente nome_razao_social numero_contrato parcela vencimento valor status_titulo tipo_parcela "
    "empreendimento"
).split()
OPTIONAL = {"nome_razao_social", "tipo_parcela", "empreendimento"}
SYNONYMS = dict(
    cpf_cnpj="cpfcnpj_cliente",
    cpfcnpj="cpfcnpj_cliente",
    status="status_titulo",
    tipo="tipo_parcela",
    coligada="empreendimento",
)


def tidy(text: str | None) -> str | None:
    text = (text or "").strip()
    return (
        None
        if text.lower() in ("", "nan", "nat", "none", "null", "na", "n/a")
        else text
    )


def digits(text: str | None) -> str | None:
    return re.sub("[^0-9]", "", text or "") or None


def amount(text: str | None) -> Decimal | None:
    cleaned = re.sub("[^0-9,.-]", "", text or "")
    if "," in cleaned and "." in cleaned:
        cleaned = cleaned.replace(
            "." if cleaned.rfind(",") > cleaned.rfind(".") else ",", ""
        )
    elif cleaned.count(".") > 1:
        cleaned = cleaned.replace(".", "")
    try:
        value = Decimal(cleaned.replace(",", ".")).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    except InvalidOperation:
        return None
    return value if abs(value) < 10**16 else None


def day(text: str | None) -> date | None:
    date_part = re.split("[ T]", (text or "").strip())[0]
    try:
        parsed = datetime.strptime(
            date_part, "%d/%m/%Y" if "/" in date_part else "%Y-%m-%d"
        ).date()
    except ValueError:
        return None
    return parsed if len(date_part) == 10 and 1678 <= parsed.year <= 2261 else None


def key(record: dict) -> str:
    return f"{tidy(record['numero_contrato']) or ''}-{tidy(record['parcela']) or ''}"


def status(record: dict) -> str | None:
    return tidy((record["status_titulo"] or "").upper())


def records(archive: dict) -> list[dict]:
    """Parse an archive's CSV records, ordered by member name and record number."""
    if not zipfile.is_zipfile(io.BytesIO(archive["content"])):
        return []
    zip_file = zipfile.ZipFile(io.BytesIO(archive["content"]))
    parsed_records = []
    for member in sorted(
        name for name in zip_file.namelist() if name.lower().endswith(".csv")
    ):
        text = io.StringIO(zip_file.read(member).decode("utf-8-sig"), newline="")
        header, *rows = [row for row in csv.reader(text, delimiter=";") if row] or [[]]
        ascii_header = [
            unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
            for name in header
        ]
        column_names = [
            "_".join(re.sub("[*/_]", " ", name).lower().split())
            for name in ascii_header
        ]
        column_names = [SYNONYMS.get(name, name) for name in column_names]
        if set(COLUMNS) - OPTIONAL <= set(column_names):
            for record_no, row in enumerate(rows, 1):
                values = dict(reversed(list(zip(column_names, row))))
                fields = {name: values.get(name) or None for name in COLUMNS}
                parsed_records.append(
                    dict(member_name=member, record_no=record_no) | fields
                )
    return parsed_records


def snapshots_by_feed(archives: list[dict]) -> dict[str, list[tuple[dict, dict]]]:
    """Return each feed's snapshots in chronological order, as (archive, state by title key) pairs."""
    snapshots = defaultdict(list)
    for archive in sorted(
        archives, key=lambda archive: (archive["sent_at"], archive["archive_id"])
    ):
        if states := {
            key(record): (status(record), amount(record["valor"]))
            for record in reversed(records(archive))
        }:
            snapshots[archive["feed"]].append((archive, states))
    return snapshots


def expected_changes(archives: list[dict]):
    for feed, snapshots in snapshots_by_feed(archives).items():
        for (_, before), (archive, after) in pairwise(snapshots):
            for title in before | after:
                if before.get(title) != after.get(title):
                    change_type = (
                        "gone"
                        if title not in after
                        else "changed" if title in before else "new"
                    )
                    old = before.get(title, (None, None))
                    new = after.get(title, (None, None))
                    yield archive["archive_id"], title, feed, change_type, old[0], new[
                        0
                    ], old[1], new[1]


def expected_history(archives: list[dict]):
    for feed, snapshots in snapshots_by_feed(archives).items():
        snapshot_dates = [archive["sent_at"].date() for archive, _ in snapshots] + [
            None
        ]
        for title in {title for _, states in snapshots for title in states}:
            runs = groupby(range(len(snapshots)), lambda i: snapshots[i][1].get(title))
            versions = [(state, list(run)) for state, run in runs if state]
            for version, (state, run) in enumerate(versions, 1):
                yield feed, title, version, *state, snapshot_dates[
                    run[0]
                ], snapshot_dates[run[-1] + 1], len(run)


def expected_latest_states(archives: list[dict]):
    latest_states = {}
    for archive in sorted(
        archives, key=lambda archive: (archive["sent_at"], archive["archive_id"])
    ):
        for record in reversed(records(archive)):
            state = (
                archive["archive_id"],
                status(record),
                day(record["vencimento"]),
                amount(record["valor"]),
            )
            latest_states[archive["feed"], key(record)] = state
    return [(*composite_key, *state) for composite_key, state in latest_states.items()]


def expected_inclusion_rows(
    archives: list[dict], held: set[str], blocked: set[str], sued: set[str]
):
    for archive in archives:
        valid_records = [
            record
            for record in records(archive)
            if day(record["vencimento"]) and tidy(record["cpfcnpj_cliente"])
        ]
        candidates = [
            (
                title,
                tidy(record["cpfcnpj_cliente"]),
                day(record["vencimento"]),
                amount(record["valor"]),
            )
            for title, record in {
                key(record): record for record in reversed(valid_records)
            }.items()
            if status(record) == "EM ABERTO"
            and (record["tipo_parcela"] or "").strip().upper()
            in ("PROSOLUTO", "ITBI", "EVOLUCAO DE OBRA")
        ]
        overdue_debtors = {
            debtor
            for _, debtor, due_date, _ in candidates
            if (archive["sent_at"].date() - due_date).days >= 90
        }
        for title, debtor, due_date, amount_due in candidates:
            if (
                debtor in overdue_debtors
                and digits(debtor) not in blocked
                and title not in held
            ):
                route = "judicial" if digits(debtor) in sued else "extrajudicial"
                yield archive["archive_id"], title, route, debtor, due_date, amount_due
