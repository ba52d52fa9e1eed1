"""Accounts that belong to one party, found by the contact details that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baaki.config import DEFAULT, Config
from baaki.operators.components import connected_components
from baaki.session import shared_dir
from baaki.sources.schemas import MONEY

# The holders of one value are linked through so many of them, not all through one.
SHARES = 64


def contact_links(customers: DataFrame) -> DataFrame:
    """Links that tie all customers with a contact value in common, about one for each customer and value."""
    outer = r"^\s+|\s+$"
    digits = F.regexp_replace("phone", "[^0-9]", "")
    values = {
        "email": F.lower(F.regexp_replace("email", outer, "")),
        "phone": F.when(F.length(digits) >= 10, F.substring(digits, -10, 10)),
        "gst": F.upper(F.regexp_replace("gst_number", outer, "")),
    }
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in values.items()))
    held = customers.select("customer_id", F.explode(kinds).alias("v")).select("customer_id", "v.kind", "v.value")
    held = held.where(F.col("value") != "").withColumn("share", F.pmod(F.xxhash64("customer_id"), F.lit(SHARES)))
    shares = held.groupBy("kind", "value", "share").agg(F.min("customer_id").alias("first"))
    firsts = shares.groupBy("kind", "value").agg(F.min("first").alias("least"))
    within = held.join(shares, ["kind", "value", "share"]).select("customer_id", "first")
    return within.unionAll(shares.join(firsts, ["kind", "value"]).select("first", "least")).where("customer_id != first")


def linked_accounts(customers: DataFrame, bills: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Every customer that shares contact details with another, with the debt of all accounts of its party."""
    shared_dir(customers.sparkSession)
    tied = connected_components(contact_links(customers)).toDF("customer_id", "party_id")
    members = tied.unionAll(tied.select("party_id", "party_id").distinct())
    owed = bills.where(F.col("status") == "Unpaid").groupBy("customer_id").agg(F.sum("due_amount").alias("owed"))
    limits = customers.select("customer_id", F.coalesce("credit_limit", F.lit(cfg.default_credit_limit)).alias("limit"))
    known = members.join(limits, "customer_id").join(owed, "customer_id", "left")
    parties = known.groupBy("party_id").agg(
        F.count("*").alias("accounts"),
        F.coalesce(F.sum("owed"), F.lit(0)).cast(MONEY).alias("party_outstanding"),
        F.max("limit").cast(MONEY).alias("highest_limit"),
    )
    # Written first, so that a party with very many accounts can be split in the join.
    parties = parties.checkpoint(eager=True)
    return members.join(parties, "party_id").select(
        "customer_id", "party_id", "accounts", "party_outstanding", "highest_limit",
        (F.col("party_outstanding") > F.col("highest_limit")).alias("over_limit"),
    )


LINKED_ACCOUNTS_SQL = r"""
WITH RECURSIVE held AS (
  SELECT customer_id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM customers
  UNION ALL
  SELECT customer_id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM customers
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
  UNION ALL
  SELECT customer_id, 'g' || upper(regexp_replace(gst_number, '^\s+|\s+$', '', 'g')) FROM customers),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM held a JOIN held b USING (k)
          WHERE length(k) > 1 AND a.customer_id <> b.customer_id),
reached AS (SELECT a AS c, a AS r FROM links UNION SELECT l.a, reached.r FROM links l JOIN reached ON reached.c = l.b),
party AS (SELECT c, min(r) AS party_id FROM reached GROUP BY 1),
owed AS (SELECT customer_id, sum(due_amount) AS owed FROM monthly_bills WHERE status = 'Unpaid' GROUP BY 1),
total AS (
  SELECT party_id, count(*) AS accounts, CAST(coalesce(sum(owed), 0) AS DECIMAL(18,2)) AS party_outstanding,
         CAST(max(coalesce(credit_limit, 5000)) AS DECIMAL(18,2)) AS highest_limit
  FROM party JOIN customers ON customers.customer_id = c LEFT JOIN owed ON owed.customer_id = c GROUP BY 1)
SELECT c AS customer_id, party_id, accounts, party_outstanding, highest_limit, party_outstanding > highest_limit AS over_limit
FROM party JOIN total USING (party_id)
"""
