"""Normalization of phone numbers to 0 plus nine digits. Other formats make one subscriber appear as several."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.parameters import validate_positive_int
from celltally.quality.records import TEXT_FORMATS
from celltally.storage.scratch import materialize

HOME_COUNTRY_CODE = 999

# Foreign numbers are valid as written and do not map to a subscriber.
_INTERNATIONAL_NUMBER_PATTERN = r"\A(?:\+|00)[1-9][0-9]{6,14}\z"


def build_number_repair_map(
    records: DataFrame, home_code: int = HOME_COUNTRY_CODE
) -> DataFrame:
    """Map each non-canonical caller or receiver number to its ``fault`` and normalized form.

    Spaces are ignored. A country code is stripped only if it equals ``home_code``. ``repaired_number``
    is null when the fault is ``foreign`` or ``unreadable``. ``uses`` counts occurrences of the raw number
    as caller or receiver; ``repaired_uses`` counts those of the normalized form, which corroborate the repair.
    """
    home_prefix_pattern = rf"\A(?:\+|00){validate_positive_int(home_code, 'home_code')}"
    # Formats that stations use, matched after removing spaces. Group 1 captures the nine digits after the zero.
    fault_patterns = {
        "lost_zero": r"\A([0-9]{9})\z",
        "country_code": home_prefix_pattern + r"([0-9]{9})\z",
        "spaces": r"\A0([0-9]{9})\z",
        "full_width": r"\A０([０-９]{9})\z",
        "address": r"\A(?:sip|tel):0([0-9]{9})(?:[@;]|\z)",
    }
    number_counts = materialize(
        records.select(
            F.explode(F.array("caller_prefix", "receiver_prefix")).alias(
                "written_number"
            )
        )
        .groupBy("written_number")
        .agg(F.count("*").alias("uses"))
    )
    raw_number = F.col("written_number")
    stripped_number = F.replace(raw_number, F.lit(" "))
    fallback_fault = F.when(
        stripped_number.rlike(_INTERNATIONAL_NUMBER_PATTERN)
        & ~stripped_number.rlike(home_prefix_pattern),
        "foreign",
    ).otherwise("unreadable")
    fault = F.coalesce(
        *(
            F.when(stripped_number.rlike(pattern), name)
            for name, pattern in fault_patterns.items()
        ),
        fallback_fault,
    )
    digits = F.coalesce(
        *(
            F.nullif(F.regexp_extract(stripped_number, pattern, 1), F.lit(""))
            for pattern in fault_patterns.values()
        )
    )
    repaired_number = F.concat(
        F.lit("0"), F.translate(digits, "０１２３４５６７８９", "0123456789")
    )
    return (
        number_counts.where(~raw_number.rlike(rf"\A{TEXT_FORMATS['caller_prefix']}\z"))
        .withColumns({"fault": fault, "repaired_number": repaired_number})
        .join(
            number_counts.toDF("repaired_number", "repaired_uses"),
            "repaired_number",
            "left",
        )
        .selectExpr(
            "written_number",
            "fault",
            "repaired_number",
            "uses",
            "coalesce(repaired_uses, 0) AS repaired_uses",
        )
    )
