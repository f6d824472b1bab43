"""Masked copies of deliveries that hide who the customers are."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.session import materialize

PLACE = ["customer_country", "customer_state", "customer_city"]  # from wide to narrow
LEFT_OUT = ["customer_zipcode", "latitude", "longitude", "order_customer_id"]


def pseudonyms(secret: str):
    """A column function that turns IDs into keyed hashes; NULL stays NULL.

    The secret travels inside the function. As a literal of an expression it
    would appear in query plans, and so in logs.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode("utf-8")

    @F.pandas_udf("string")
    def pseudonym(ids: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(ids)  # NULL has the code -1, the last name
        names = [hmac.new(key, i.encode("utf-8"), hashlib.sha256).hexdigest() for i in distinct]
        return pd.Series(np.array([*names, None], dtype=object)[codes])

    return pseudonym


def shared_places(lines: DataFrame, least_customers: int) -> DataFrame:
    """Each distinct customer place of which something may stay, with the number of its parts that may (_parts).

    Places shared by enough customers keep country, state and city. The customers
    of all others are counted anew per country and state, then those still
    left per country. A place with a NULL part can only keep the parts before it.
    """
    left = materialize(lines.select(*PLACE, "customer_id").distinct(), "customer_places")
    found = []
    for parts in range(len(PLACE), 0, -1):
        place = PLACE[:parts]
        customers = left.dropna(subset=place).groupBy(*place).agg(F.count_distinct("customer_id").alias("_n"))
        shared = materialize(customers.filter(F.col("_n") >= least_customers).select(*place), "shared_places")
        found.append(left.join(shared, place, "left_semi").select(*PLACE).distinct().withColumn("_parts", F.lit(parts)))
        left = left.join(shared, place, "left_anti")
    return materialize(reduce(DataFrame.unionByName, found), "kept_places")


def mask_customers(lines: DataFrame, secret: str, least_customers: int = 5) -> DataFrame:
    """The lines with pseudonyms for customer IDs, and customer places only as far as enough customers share them.

    Equal IDs get equal pseudonyms, also in other tables masked with the same
    secret. Zip codes, coordinates and the second customer ID are left out.
    """
    places = shared_places(lines, least_customers).withColumnsRenamed({c: f"_{c}" for c in PLACE})
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE])
    kept = {c: F.when(F.col("_parts") > i, F.col(c)) for i, c in enumerate(PLACE)}
    masked = lines.join(places, same, "left").withColumns({**kept, "customer_id": pseudonyms(secret)("customer_id")})
    return masked.select(*[c for c in lines.columns if c not in LEFT_OUT])
