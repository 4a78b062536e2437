"""Daily end-to-end job for all three creditors, from delivered files to the collection system's import files."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.releasing import (
    ERP,
    INSTALMENT,
    NOTARY,
    Limits,
    release,
    released_titles,
)
from tieout.plans.erp import ErpRules
from tieout.plans.instalment import InstalmentRules
from tieout.plans.notary import NotaryRules
from tieout.settings import DEFAULT_RUN_DATE
from tieout.sinks.releases import Releases
from tieout.storage import new_scratch_path

NAME = "all_creditors"


@dataclass(frozen=True)
class AgencyRules:
    """Business rules for all three creditors."""

    instalment: InstalmentRules = InstalmentRules()
    erp: ErpRules = ErpRules()
    notary: NotaryRules = NotaryRules()


def reconcile_all_creditors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    rules: AgencyRules = AgencyRules(),
    resume: bool = False,
    limits: Limits = Limits(),
) -> DataFrame:
    """Publish every creditor's inclusion, settlement and hand-back files as one release and return their titles.

    Each ledger is read from the ``delivery`` in its creditor's rules, if set. All ledgers are read and validated
    before any file is written, and all files are audited before they replace the last successful release.
    """
    releases = Releases(spark, output_dir or new_scratch_path(spark, "output"), NAME)
    creditor_rules = {
        INSTALMENT: rules.instalment,
        ERP: rules.erp,
        NOTARY: rules.notary,
    }
    return released_titles(
        spark,
        release(releases, creditor_rules, data_dir, run_date, resume, limits=limits),
    )
