"""Offer fact cleaning: title and body text, posting dates, blank values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import day_first_text, iso_timestamp_date
from ..functions.joins import spread
from ..functions.text import blank_to_null, clean_offer_text, empty_to_null

TEXT_COLUMNS = ("libelle_emploi", "contenu", "description", "libelle")


def clean_offers(offers: DataFrame) -> DataFrame:
    """Cleaned offer fact.

    Title and body follow the offer text rule; ``date_posted`` becomes the
    written day-first date of an ISO timestamp (null otherwise) and
    ``posted_on`` the same date typed; empty text becomes null.
    """
    posted = iso_timestamp_date("date_posted")
    cols = []
    for name in offers.columns:
        if name.lower() in TEXT_COLUMNS:
            cols.append(empty_to_null(clean_offer_text(name)).alias(name))
        elif name == "date_posted":
            cols.append(day_first_text(posted).alias("date_posted"))
        elif name == "id_offre" or name.startswith("id_"):
            cols.append(F.col(name))
        else:
            cols.append(blank_to_null(name).alias(name) if dict(offers.dtypes)[name] == "string"
                        else F.col(name))
    if "date_posted" in offers.columns:
        cols.append(posted.alias("posted_on"))
    return spread(offers).select(*cols)
