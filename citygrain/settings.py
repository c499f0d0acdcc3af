"""Deployment settings: the target city and the rules for filtering out implausible sales."""

from dataclasses import dataclass


@dataclass(frozen=True)
class City:
    """Codes that identify a city in national datasets.

    Commune and block codes start with ``department``. A district's commune code is
    ``district_prefix`` followed by its number, zero-padded to two digits.
    """

    name: str
    department: str
    district_prefix: str

    def district_code(self, district: int) -> str:
        """Return a district's commune code, e.g. ``75106`` for district 6 of Paris."""
        return f"{self.district_prefix}{district:02d}"


@dataclass(frozen=True)
class SaleFilterRules:
    """Filters that keep dwelling sales and exclude outbuildings, bulk sales and entry errors."""

    dwelling_types: tuple[str, ...] = ("Appartement", "Maison")
    max_area_m2: float = 1000.0
    min_price_m2: float = 500.0
    max_price_m2: float = 50000.0


PARIS = City(name="Paris", department="75", district_prefix="751")
SALE_RULES = SaleFilterRules()
FLAT, HOUSE = SALE_RULES.dwelling_types

# Key columns of the two zone layers.
DISTRICT_COL = "arrondissement"
BLOCK_COL = "code_iris"
