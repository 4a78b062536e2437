"""Parsers for notary deliveries: protest files (fixed-width or ';'-delimited) and the fee payments file."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    get,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring,
    to_date,
    transform,
    when,
)

from tieout.errors import InputError
from tieout.functions.amounts import parse_fee, strip_currency
from tieout.functions.dates import complete_time
from tieout.functions.parties import FORMATTED_DOCUMENT_PATTERN, postcode
from tieout.functions.text import (
    FALSE_TOKENS,
    TRUE_TOKENS,
    blank_to_null,
    first_match,
    squeeze,
    tidy,
    truth_text,
    keep_word_characters,
)
from tieout.operators.joins import lookup_join
from tieout.operators.rejects import first_reject_reason
from tieout.operators.schema import find_column_by_keywords, with_pushdown_barrier

# The eleven protest fields in file order, mapped to their header labels.
FIELDS = {
    "protocolo": "Protocolo",
    "vr_titulo": "VrTitulo",
    "dt_anuencia": "DtAnuencia",
    "devedor": "Devedor",
    "endereco": "Endereco",
    "cidade": "Cidade",
    "cep": "Cep",
    "cpf_cnpj": "CpfCnpj",
    "intimado": "Intimado",
    "custas": "Custas",
    "credor": "Credor",
}

# Reasons for rejecting a line.
UNRECOGNISED = "formato_nao_reconhecido"
INCOMPLETE = "colunas_incompletas"
NO_PROTOCOL = "protocolo_vazio"

# Patterns for fields that can be misplaced in the creditor column, in extraction order.
_MISPLACED_FIELD_PATTERNS = {
    "intimado": rf"(?iU:\b(?:{'|'.join(TRUE_TOKENS + FALSE_TOKENS)})\b)",
    "cpf_cnpj": FORMATTED_DOCUMENT_PATTERN,
    "custas": r"R\$ *[\d.,]+",
}

# A field either starts with a quote or contains no separator. An unclosed quote consumes the rest of the line.
_QUOTED_PART_PATTERN = '"((?:[^"]|"")*+)"?'
_CSV_FIELD_PATTERN = f";((?:{_QUOTED_PART_PATTERN})?+[^;]*+)"


def parse_lines(
    lines_df: DataFrame, first_lines_df: DataFrame | None = None
) -> DataFrame:
    """Parse each data line into the eleven fields, or set a reject ``reason``. Drop headers and blank lines.

    Lines containing ';' are parsed as delimited. The rest are parsed as fixed-width, using the column offsets of the
    header on the file's first line. Only the offsets are joined to the lines, so a file is never collected in a single
    task. If ``lines_df`` contains partial files, ``first_lines_df`` must contain the first line of each file.
    """
    headers_df = _detect_headers(lines_df if first_lines_df is None else first_lines_df)
    data_df = lookup_join(
        lines_df.filter(col("raw_line").rlike(r"(?U)\S")), headers_df, ["file_name"]
    )
    data_df = data_df.filter("NOT line_id <=> header_id")

    line = col("raw_line")
    fixed_width = transform(
        "spans", lambda span: substring(line, span["start"], span["width"])
    )
    cells = (
        when(~line.contains(";"), fixed_width)
        .when(line.contains('"'), _split_quoted(line))
        .otherwise(split(line, ";"))
    )
    reject_conditions = {
        UNRECOGNISED: isnull("cells"),
        INCOMPLETE: size("cells") != len(FIELDS),
        NO_PROTOCOL: _get_cell(0) == "",
    }
    is_valid = isnull("reason")
    return (
        with_pushdown_barrier(data_df, cells=cells)
        .withColumn("reason", first_reject_reason(reject_conditions))
        .withColumns(
            {
                name: blank_to_null(when(is_valid, _get_cell(index)))
                for index, name in enumerate(FIELDS)
            }
        )
        .drop("header_id", "spans", "cells")
    )


def clear_parsed_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for valid lines, since their content is already in the parsed fields."""
    return parsed_df.withColumn("raw_line", expr("if(reason IS NULL, NULL, raw_line)"))


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line ID, reject reason and raw text."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_id", "reason", "raw_line"
    )


def repair_fields(parsed_df: DataFrame) -> DataFrame:
    """Extract misplaced fields from the creditor column of valid lines, and normalise flags, fees, postcodes and times.

    Only null fields are filled, and ``repaired`` counts them. ``data_extracao`` is the date the file was received.
    """
    df = parsed_df.filter("reason IS NULL").withColumn("repaired", lit(0))
    has_match = isnotnull("found")
    for name, pattern in _MISPLACED_FIELD_PATTERNS.items():
        without_first_match = regexp_replace("credor", f"^(.*?)(?:{pattern})", "$1")
        df = df.withColumn(
            "found", when(isnull(name), first_match("credor", pattern))
        ).withColumns(
            {
                name: coalesce(name, "found"),
                "credor": when(has_match, without_first_match).otherwise(col("credor")),
                "repaired": col("repaired") + has_match.cast("int"),
            }
        )
    normalised = {
        "dt_anuencia": complete_time("dt_anuencia"),
        "cep": postcode("cep"),
        "cpf_cnpj": col("cpf_cnpj"),
        "intimado": truth_text("intimado"),
        "custas": blank_to_null(strip_currency("custas")),
        "credor": blank_to_null(squeeze("credor")),
        "data_extracao": to_date("received_at"),
    }
    # Each repair depends on the previous one, so predicate pushdown through them would blow up the expression size.
    return with_pushdown_barrier(df, **normalised).selectExpr(
        "line_id", *FIELDS, "repaired", "data_extracao"
    )


def filter_latest_delivery(parsed_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the parsed lines received on the latest ``received_at`` date in ``lines_df``."""
    return parsed_df.filter(
        to_date("received_at") == lines_df.agg(to_date(F.max("received_at"))).scalar()
    )


def to_base_schema(parsed_df: DataFrame) -> DataFrame:
    """Convert parsed lines to the schema of the base table that the notary also delivers."""
    return (
        repair_fields(parsed_df).withColumnRenamed("line_id", "row_id").drop("repaired")
    )


def parse_fee_payments(fees_df: DataFrame, extraction_date: date | None) -> DataFrame:
    """Parse the fees file and sum the two payments in each row. Columns are resolved by header keywords."""
    if extraction_date is None:
        raise InputError("the fees file needs an extraction date")
    protocol = blank_to_null(
        keep_word_characters(tidy(find_column_by_keywords(fees_df, "protocolo")))
    )
    return fees_df.select(
        protocol.alias("protocolo"),
        parse_fee(find_column_by_keywords(fees_df, "custas", "pago")).alias(
            "custas_pagas"
        ),
        parse_fee(find_column_by_keywords(fees_df, "cancelamento", "pago")).alias(
            "cancelamento_pago"
        ),
    ).selectExpr(
        "*",
        "custas_pagas + cancelamento_pago AS valor_total_pago",
        f"DATE '{extraction_date}' AS data_extracao",
    )


def _detect_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_id``, if any, and the field ``spans`` if it has a complete fixed-width header."""
    header = col("raw_line")
    headers_df = (
        lines_df.withColumn(
            "raw_line", when(header.contains(FIELDS["protocolo"]), header)
        )
        .groupBy("file_name")
        .agg(
            F.min("line_id").alias("line_id"),
            min_by("raw_line", "line_id").alias("raw_line"),
        )
        .withColumn(
            "starts", array(*(instr(header, label) for label in FIELDS.values()))
        )
    )

    def build_span(start: Column) -> Column:
        end = coalesce(
            array_min(F.filter("starts", lambda offset: offset > start)),
            length(header) + 1,
        )
        return struct(start.alias("start"), (end - start).alias("width"))

    header_id = when(header.isNotNull(), col("line_id"))
    spans = when(
        ~header.contains(";") & (array_min("starts") > 0),
        transform("starts", build_span),
    )
    return headers_df.select(
        "file_name", header_id.alias("header_id"), spans.alias("spans")
    )


def _split_quoted(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(
            regexp_extract(cell, f"^{_QUOTED_PART_PATTERN}", 1), lit('""'), lit('"')
        )
        return concat(unescaped, regexp_replace(cell, f"^{_QUOTED_PART_PATTERN}", ""))

    return transform(
        regexp_extract_all(concat(lit(";"), line), lit(_CSV_FIELD_PATTERN), 1), unquote
    )


def _get_cell(index: int) -> Column:
    return squeeze(rtrim(get("cells", index)))
