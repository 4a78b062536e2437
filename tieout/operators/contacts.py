"""Normalise a ledger's phone and email columns into one row per debtor and contact."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    when,
)

from tieout.functions.parties import PHONE_LENGTHS
from tieout.functions.text import digits, quoted
from tieout.operators.dedup import first_per_key
from tieout.operators.layouts import select_text_fields
from tieout.operators.schema import find_existing_columns
from tieout.operators.screening import ValidationResult, Validator, apply_validators

_CONTACT_ARRAY_TYPE = "array<struct<is_phone:boolean,contact:string>>"


@dataclass(frozen=True)
class ContactRules:
    """Source columns and validation rules for contacts.

    If ``phone_columns`` is None, they are detected by name. If ``phone_digits`` is None, any length is accepted.
    """

    phone_columns: tuple[str, ...] | None = None
    mail_columns: tuple[str, ...] = ("email",)
    phone_digits: tuple[int, ...] | None = PHONE_LENGTHS
    mail_needs_at_sign: bool = True
    mails_are_principal: bool = True


def phone_columns(df: DataFrame, rules: ContactRules = ContactRules()) -> list[str]:
    """Return the configured phone columns present in ``df``, or detect them by name if not configured."""
    if rules.phone_columns is not None:
        return find_existing_columns(df, rules.phone_columns)
    return [
        name
        for name in df.columns
        if name.lower().startswith("tel") or "telefone" in name.lower()
    ]


def first_phone(df: DataFrame, rules: ContactRules = ContactRules()) -> Column:
    """Return the digits of the first phone column that contains any."""
    return coalesce(
        *(digits(quoted(name)) for name in phone_columns(df, rules)),
        lit(None).cast("string"),
    )


def extract_contacts(
    df: DataFrame, keep_columns: list[str], rules: ContactRules = ContactRules()
) -> ValidationResult:
    """Unpivot the contact columns of cleaned data into one row per non-null contact, and validate each contact.

    The output has ``keep_columns`` plus ``position``, ``is_phone`` and ``contact``. Phones are reduced to digits.
    """
    source_columns = [(True, name) for name in phone_columns(df, rules)]
    source_columns += [
        (False, name) for name in find_existing_columns(df, rules.mail_columns)
    ]
    contact_structs = [
        expr(f"named_struct('is_phone', {is_phone}, 'contact', string({quoted(name)}))")
        for is_phone, name in source_columns
    ]
    contacts_df = (
        df.select(
            *keep_columns,
            posexplode(array(*contact_structs).cast(_CONTACT_ARRAY_TYPE)).alias(
                "position", "cell"
            ),
        )
        .select(*keep_columns, "position", "cell.*")
        .filter("contact IS NOT NULL")
        .withColumn(
            "contact",
            when(col("is_phone"), digits("contact")).otherwise(col("contact")),
        )
    )
    is_valid_phone = (
        length("contact").isin(*rules.phone_digits)
        if rules.phone_digits
        else isnotnull("contact")
    )
    is_valid_email = (
        contains("contact", lit("@")) if rules.mail_needs_at_sign else lit(True)
    )
    return apply_validators(
        contacts_df,
        [
            Validator.of(
                "usable",
                when(col("is_phone"), is_valid_phone).otherwise(is_valid_email),
            )
        ],
    )


def deduplicate_contacts(
    contacts_df: DataFrame, debtor_key: str | Sequence[str], order_by: str
) -> DataFrame:
    """Keep the first occurrence of each contact per debtor. Emails are compared case-insensitively."""
    normalised_df = contacts_df.withColumn("_comparable", lower("contact"))
    keys = [
        *([debtor_key] if isinstance(debtor_key, str) else debtor_key),
        "is_phone",
        "_comparable",
    ]
    return first_per_key(normalised_df, keys, [order_by, "position"]).drop(
        "_comparable"
    )


def to_contact_layout(
    contacts_df: DataFrame, run_date: date, rules: ContactRules = ContactRules()
) -> DataFrame:
    """Convert contacts to the collection system's import layout. Each row has either a phone or an email."""
    is_phone = col("is_phone")
    contact = col("contact")
    return select_text_fields(
        contacts_df,
        cpfcnpj_cliente="cpfcnpj_cliente",
        telefone=when(is_phone, contact),
        email=when(~is_phone, contact),
        observacao=lit(f"Base - {run_date:%d/%m/%Y}"),
        nome="nome_razao_social",
        telefone_principal=when(is_phone | lit(rules.mails_are_principal), "1"),
    )
