"""Clean the statistical source files, resolving columns by header."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygrain.functions.numbers import round_scaled, row_mean
from citygrain.functions.text import (
    parse_decimal,
    parse_decimal_comma,
    parse_integer,
    parse_two_digits,
)
from citygrain.operators.columns import compute_once, matches, format_numbered_name
from citygrain.operators.reshape import alias_with_labels, pivot_first, unpivot_labelled
from citygrain.settings import BLOCK_COL, DISTRICT_COL, PARIS, City
from citygrain.sources.delimited import LandedFile

YEAR_HEADER = "Année"

# Maps each output income column to its source field code.
INCOME_FIELDS = {
    "revenu_median": "DEC_MED21",
    "taux_pauvrete": "DEC_TP6021",
    "q1_revenu": "DEC_Q121",
    "q3_revenu": "DEC_Q321",
    "d1_revenu": "DEC_D121",
    "d9_revenu": "DEC_D921",
    "rapport_interdecile": "DEC_RD21",
    "indice_gini": "DEC_GI21",
    "part_imposition": "DEC_PIMP21",
    "ratio_s80_s20": "DEC_S80S2021",
}

# Header substrings that identify the all-day and night columns in the noise file.
ALL_DAY_MARKERS = ("Lden", "lden")
NIGHT_MARKERS = (" Ln ", "ln_")

# Air quality file: city-wide headers, and the substrings shared by all per-district headers.
CITY_EXPOSURE_COLUMNS = {
    "Nbre Parisiens soumis à dépassement VR PM2.5": "pm25_parisiens_depasse_vr",
    "Nbre Parisiens soumis à dépassement VR NO2": "no2_parisiens_depasse_vr",
}
DISTRICT_EXPOSURE_MARKERS = ("ardt soumis", "NO2")
_AIR_KEYS = ("line_no", "annee")


def clean_income(file: LandedFile, city: City = PARIS) -> DataFrame:
    """Return the city's census blocks that have a median income. Suppressed values become null."""
    block_code = file.field("IRIS")
    return (
        file.rows.filter(block_code.startswith(city.department))
        .select(
            block_code.alias(BLOCK_COL),
            F.substring(block_code, 1, 5).alias("code_commune"),
            parse_two_digits(block_code, 4).alias(DISTRICT_COL),
            *(
                parse_decimal_comma(file.field(header)).alias(name)
                for name, header in INCOME_FIELDS.items()
            ),
        )
        .filter(F.col("revenu_median").isNotNull())
    )


def clean_crime(file: LandedFile, city: City = PARIS) -> DataFrame:
    """Pivot to one row per year and one column per indicator, using the first rate in the file."""
    rates = file.rows.filter(file.field("Code_departement") == city.department).select(
        "line_no",
        parse_integer(file.field("annee")).alias("annee"),
        file.field("indicateur").alias("indicateur"),
        parse_decimal_comma(file.field("taux_pour_mille")).alias("taux_pour_mille"),
        F.lit(city.department).alias("departement"),
    )
    rates_with_year = rates.filter(F.col("annee").isNotNull())
    return pivot_first(
        rates_with_year,
        ["annee", "departement"],
        "indicateur",
        "taux_pour_mille",
        "line_no",
    )


def unpivot_crime_rates(crime: DataFrame) -> DataFrame:
    """Unpivot the crime table to long format, dropping missing rates."""
    long_df = unpivot_labelled(
        crime, ["annee", "departement"], "indicateur", "taux_pour_mille"
    )
    return long_df.dropna(subset="taux_pour_mille").select(
        "annee", "indicateur", "taux_pour_mille", "departement"
    )


def clean_noise(file: LandedFile, city: City = PARIS) -> DataFrame:
    """Compute yearly all-day and night noise levels as unweighted means of reporting stations."""

    def mean_level(markers: tuple[str, ...]) -> Column:
        station_fields = file.fields(partial(matches, any_of=markers))
        return round_scaled(
            row_mean([parse_decimal(level) for _, level in station_fields]), 1
        )

    levels = compute_once(
        file.rows,
        lden_moyen=mean_level(ALL_DAY_MARKERS),
        ln_moyen=mean_level(NIGHT_MARKERS),
    )
    return levels.filter(F.col("lden_moyen").isNotNull()).select(
        parse_integer(file.field(YEAR_HEADER)).alias("annee"),
        "lden_moyen",
        "ln_moyen",
        F.lit(f"{city.name} (moyenne stations)").alias("scope"),
    )


def clean_air_quality(file: LandedFile) -> DataFrame:
    """Parse counts of people exposed above limits, one column per area. Drop rows with no year."""
    exposure_fields = [
        (format_numbered_name(header, "ardt", "arr_{:02d}_nb_personnes_no2"), field)
        for header, field in file.fields(
            partial(matches, all_of=DISTRICT_EXPOSURE_MARKERS)
        )
    ]
    exposure_fields += [
        (name, file.field(header)) for header, name in CITY_EXPOSURE_COLUMNS.items()
    ]
    counts = ((name, parse_decimal(field)) for name, field in exposure_fields)
    df = file.rows.withColumn("annee", parse_integer(file.field(YEAR_HEADER)))
    return df.dropna(subset="annee").select(
        *_AIR_KEYS, *alias_with_labels(counts, reserved=_AIR_KEYS)
    )


def unpivot_air_quality(air_quality: DataFrame) -> DataFrame:
    """Unpivot the air quality table to long format, keeping null values."""
    return unpivot_labelled(air_quality, _AIR_KEYS, "colonne", "valeur")
