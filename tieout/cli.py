"""CLI to validate deliveries, run, release or correct a reconciliation, run a single job, and compare runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog import discover_jobs
from tieout.errors import ConfigError, DeliveryRefused, InputError, require_choice
from tieout.jobs import all_creditors, audits, erp, instalment, notary
from tieout.jobs.corrections import write_corrections
from tieout.jobs.gate import gate_deliveries
from tieout.jobs.releasing import CREDITORS, Limits, release, restore, verify_release
from tieout.plans.declared import validate_config, run_from_config
from tieout.session import build_session
from tieout.settings import load_config, apply_overrides
from tieout.sinks.output import Output
from tieout.sinks.releases import Releases, Version
from tieout.sources.intake import Delivery
from tieout.storage import temporary_tables

log = logging.getLogger("tieout")

FULL_RUNS = {
    instalment.NAME: instalment.instalment_full_run,
    erp.NAME: erp.erp_full_run,
    notary.NAME: notary.notary_full_run,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on rejected input or any other failure."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except Exception:
        log.exception("the run failed")
        return 1
    return 0


def _run_creditor(arguments: argparse.Namespace) -> None:
    options = {
        "stage": arguments.stage,
        "resume": arguments.resume,
        "skip_extraction": arguments.skip_extraction,
    }
    with temporary_tables(_get_session(arguments)):
        summary = _call(
            FULL_RUNS[arguments.creditor], arguments, _ledger(arguments), **options
        )
        summary.orderBy("stage", "bucket").show(100, truncate=False)


def _release(arguments: argparse.Namespace) -> None:
    spark = _get_session(arguments)
    creditor = CREDITORS[arguments.creditor]
    releases = Releases(spark, arguments.output, creditor.name)
    rules = _load_rules(creditor.rules, arguments)
    limits = Limits(arguments.max_shrinkage, arguments.max_closed)
    with temporary_tables(spark):
        creditors = {creditor: apply_overrides(rules, _ledger(arguments))}
        version = release(
            releases,
            creditors,
            arguments.data,
            arguments.run_date,
            arguments.resume,
            limits=limits,
        )
    log.info("the files in %s are now current", version.folder)


def _list_current(arguments: argparse.Namespace) -> None:
    version = _current(arguments)
    if arguments.verify:
        verify_release(_get_session(arguments), version)
    for creditor, entry in version.manifest["creditors"].items():
        for file in chain(*entry["files"].values()):
            print(f"{file['rows']}\t{version.folder}/{creditor}/{file['path']}")


def _restore(arguments: argparse.Namespace) -> None:
    log.info(
        "the files in %s are current again",
        restore(_open_releases(arguments), arguments.version).folder,
    )


def _correct(arguments: argparse.Namespace) -> None:
    imported = _open_releases(arguments).version(arguments.imported)
    folder = f"{arguments.output}/corrections"
    corrections = write_corrections(
        _get_session(arguments),
        imported,
        _current(arguments),
        f"{folder}/{arguments.name}",
    )
    group_cols = ["credor", "stage", "correction"]
    corrections.groupBy(group_cols).count().orderBy(group_cols).show(
        100, truncate=False
    )


def _gate(arguments: argparse.Namespace) -> None:
    spark = _get_session(arguments)
    with temporary_tables(spark):
        manifest = gate_deliveries(
            spark, arguments.data, arguments.output, _load_rules(Delivery(), arguments)
        )
    if not (rejected := manifest.filter("NOT admitted")).isEmpty():
        rejected.orderBy("file").show(truncate=False)
        raise DeliveryRefused(
            f"some deliveries are refused; see {arguments.output}/gate"
        )


def _run_job(arguments: argparse.Namespace) -> None:
    jobs = discover_jobs()
    spark = _get_session(arguments)
    require_choice("job", arguments.name, jobs)
    with temporary_tables(spark):
        result = _call(jobs[arguments.name], arguments, {})
        writer = Output(spark, f"{arguments.output}/results", arguments.name)
        stored_df = writer.store(result)
    stored_df.show()
    log.info("%s rows are in %s/rows", writer.counts["rows"], writer.folder)
    if jobs[arguments.name] is audits.verify_outputs:
        audits.require_importable(stored_df)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _run_declared(arguments: argparse.Namespace) -> None:
    config = load_config(arguments.config)
    validate_config(config)
    spark = _get_session(arguments)
    with temporary_tables(spark):
        run_from_config(
            spark, config, arguments.data, arguments.output, arguments.run_date
        ).raise_if_failed()


def _check(arguments: argparse.Namespace) -> None:
    validate_config(load_config(arguments.config))
    log.info("%s is a valid configuration", arguments.config)


def _compare(arguments: argparse.Namespace) -> None:
    audits.compare_written_runs(
        _get_session(arguments), arguments.current, arguments.previous
    ).show(truncate=False)


def _call(
    job: Callable[..., DataFrame],
    arguments: argparse.Namespace,
    overrides: dict,
    **options,
) -> DataFrame:
    """Call a job with the common CLI arguments it accepts, applying ``overrides`` on top of its loaded rules."""
    parameters = inspect.signature(job).parameters
    if arguments.rules or overrides:
        if "rules" not in parameters:
            raise ConfigError(f"{job.__name__} has no rules to change")
        options["rules"] = apply_overrides(
            _load_rules(parameters["rules"].default, arguments), overrides
        )
    common_options = {"output_dir": arguments.output, "run_date": arguments.run_date}
    options |= {
        name: value for name, value in common_options.items() if name in parameters
    }
    return job(_get_session(arguments), arguments.data, **options)


def _load_rules(defaults: Any, arguments: argparse.Namespace) -> Any:
    return apply_overrides(
        defaults, load_config(arguments.rules) if arguments.rules else {}
    )


def _ledger(arguments: argparse.Namespace) -> dict:
    return {"delivery": {"path": arguments.ledger}} if arguments.ledger else {}


def _open_releases(arguments: argparse.Namespace) -> Releases:
    return Releases(_get_session(arguments), arguments.output, arguments.name)


def _current(arguments: argparse.Namespace) -> Version:
    if not (version := _open_releases(arguments).current()):
        raise InputError(
            f"nothing has been released for {arguments.name} in {arguments.output}"
        )
    return version


def _get_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(arguments.master)


def _build_parser() -> argparse.ArgumentParser:
    spark_options = argparse.ArgumentParser(add_help=False)
    spark_options.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    run_options.add_argument("--data", required=True, help="the folder of input tables")
    run_options.add_argument(
        "--output", required=True, help="the folder under which the run writes"
    )
    run_options.add_argument(
        "--run-date",
        required=True,
        type=date.fromisoformat,
        help="the day ages are measured to",
    )
    rules_options = argparse.ArgumentParser(add_help=False, parents=[run_options])
    rules_options.add_argument(
        "--rules", help="a JSON or YAML file with changes to the creditor's rules"
    )
    ledger_options = argparse.ArgumentParser(add_help=False, parents=[rules_options])
    ledger_options.add_argument("creditor", choices=FULL_RUNS)
    ledger_options.add_argument(
        "--ledger",
        help="the delivered file or folder of files, in place of the ledger's table",
    )
    release_options = argparse.ArgumentParser(add_help=False, parents=[spark_options])
    release_options.add_argument("name", choices=[*CREDITORS, all_creditors.NAME])
    release_options.add_argument(
        "--output", required=True, help="the folder under which the files were released"
    )

    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile a ledger with the collection system."
    )
    commands = parser.add_subparsers(required=True)

    run_cmd = commands.add_parser(
        "run", parents=[ledger_options], help="run a creditor's reconciliation"
    )
    stage_group = run_cmd.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--stage", help="run just this stage, on the results of the earlier ones"
    )
    stage_group.add_argument(
        "--resume", action="store_true", help="go on after the last finished stage"
    )
    run_cmd.add_argument(
        "--skip-extraction",
        action="store_true",
        help="reuse the extracts of an earlier run",
    )
    run_cmd.set_defaults(command=_run_creditor)

    release_cmd = commands.add_parser(
        "release",
        parents=[ledger_options],
        help="run, audit, and make the files current",
    )
    release_cmd.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that earlier attempts have finished",
    )
    release_cmd.add_argument(
        "--max-shrinkage",
        type=float,
        help="the share of its records that the ledger may have lost",
    )
    release_cmd.add_argument(
        "--max-closed",
        type=float,
        help="the share of the system's titles that may be closed",
    )
    release_cmd.set_defaults(command=_release, **vars(Limits()))

    current_cmd = commands.add_parser(
        "current",
        parents=[release_options],
        help="list the import files that are current",
    )
    current_cmd.add_argument(
        "--verify",
        action="store_true",
        help="read them first, and fail if any has changed",
    )
    current_cmd.set_defaults(command=_list_current)

    restore_cmd = commands.add_parser(
        "restore",
        parents=[release_options],
        help="make an earlier version current again",
    )
    restore_cmd.add_argument(
        "--version", required=True, type=int, help="the number of that version"
    )
    restore_cmd.set_defaults(command=_restore)

    correct_cmd = commands.add_parser(
        "correct",
        parents=[release_options],
        help="write what to undo and to import instead",
    )
    correct_cmd.add_argument(
        "--imported",
        required=True,
        type=int,
        help="the version that the system has imported",
    )
    correct_cmd.set_defaults(command=_correct)

    gate_cmd = commands.add_parser(
        "gate",
        parents=[spark_options],
        help="check delivered files; fail if any are refused",
    )
    gate_cmd.add_argument(
        "--data",
        required=True,
        help="the folder of deliveries, each a file or a folder",
    )
    gate_cmd.add_argument(
        "--output",
        required=True,
        help="the folder under which the findings are written",
    )
    gate_cmd.add_argument(
        "--rules", help="a JSON or YAML file with the files' format and the floors"
    )
    gate_cmd.set_defaults(command=_gate)

    job_cmd = commands.add_parser(
        "job", parents=[rules_options], help="run any one job and store its result"
    )
    job_cmd.add_argument("name", help="a name from the list of jobs")
    job_cmd.set_defaults(command=_run_job)

    verify_cmd = commands.add_parser(
        "verify",
        parents=[rules_options],
        help="audit written files; fail if they are unsound",
    )
    verify_cmd.set_defaults(command=_run_job, name=audits.verify_outputs.__name__)

    commands.add_parser("jobs", help="list all jobs and what each does").set_defaults(
        command=_list_jobs
    )

    declared_cmd = commands.add_parser(
        "declared",
        parents=[run_options],
        help="run a reconciliation from its configuration",
    )
    declared_cmd.add_argument("config", help="a JSON or YAML file")
    declared_cmd.set_defaults(command=_run_declared)

    check_cmd = commands.add_parser(
        "check", help="check a configuration without running it"
    )
    check_cmd.add_argument("config", help="a JSON or YAML file")
    check_cmd.set_defaults(command=_check)

    compare_cmd = commands.add_parser(
        "compare", parents=[spark_options], help="compare the outputs of two runs"
    )
    compare_cmd.add_argument(
        "current", help="the folder of a creditor's run, which holds its run.json"
    )
    compare_cmd.add_argument(
        "previous", help="the folder of an earlier run of the same creditor"
    )
    compare_cmd.set_defaults(command=_compare)
    return parser
