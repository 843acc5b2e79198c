"""Identity resolution: link accounts that share an email or phone number, directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.analytics.totals import with_spend
from starwright.functions.text import normalize_email, normalize_phone
from starwright.operators.components import connected_components
from starwright.operators.keys import find_duplicates
from starwright.operators.sizing import materialize_for_reuse
from starwright.operators.skew import join_lookup_tables
from starwright.sources.store import Snapshot, publish
from starwright.warehouse.views import Warehouse

MERGED_ATTRIBUTES = ("first_name", "last_name", "email", "phone", "country")
PEOPLE = "people"
ACCOUNT_PEOPLE = "account_people"


def cluster_by_contact(
    customers: DataFrame, also_equal: Sequence[str] = ()
) -> DataFrame:
    """Return each ``customer_id`` with its cluster id (the smallest id in the cluster) and cluster size.

    A shared contact only links accounts whose ``also_equal`` columns are also equal and non-null.
    Accounts are linked to the smallest id with that contact rather than pairwise, so even a widely
    shared contact adds only one edge per account.
    """
    contact = F.explode(
        F.array(normalize_email(F.col("email")), normalize_phone(F.col("phone")))
    )
    contacts = customers.select(
        "customer_id", *also_equal, contact.alias("contact")
    ).dropna()
    contacts = materialize_for_reuse(
        contacts.select(
            F.col("customer_id").alias("a"),
            F.struct("contact", *also_equal).alias("link"),
        )
    )
    shared_contacts = materialize_for_reuse(
        find_duplicates(contacts, ["link"], F.min("a").alias("b")).drop("occurrences")
    )
    edges = join_lookup_tables(
        contacts, {"link": shared_contacts}, spread_by=["a"]
    ).filter(F.col("a") != F.col("b"))
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return customers.join(components, "customer_id", "left").select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def resolve_person_ids(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``person_id``. Birthdates must also match, since households share contacts."""
    return cluster_by_contact(customers, also_equal=["birthdate"]).selectExpr(
        "customer_id", "cluster_id AS person_id"
    )


def latest_attribute_aggregates() -> list[Column]:
    """Return aggregate expressions for each attribute's latest non-null value, ordered by ``customer_id``."""
    customer_id = F.col("customer_id")
    return [
        F.max_by(attribute, F.when(F.col(attribute).isNotNull(), customer_id)).alias(
            attribute
        )
        for attribute in MERGED_ATTRIBUTES
    ]


def merge_customers(warehouse: Warehouse, location: str) -> Snapshot:
    """Publish ``people`` (one record per person with their combined spend) and the ``account_people`` mapping table.

    Each attribute comes from the newest account where it is non-null.
    """
    with publish(warehouse.spark, location) as publication:
        publication.replace_table(
            ACCOUNT_PEOPLE, resolve_person_ids(warehouse.customers)
        )
        accounts = with_spend(warehouse.customers, warehouse.lines())
        totals = (F.sum(name).alias(name) for name in ("orders", "total_spent"))
        accounts_by_person = accounts.join(
            publication.current.read(ACCOUNT_PEOPLE), "customer_id"
        ).groupBy("person_id")
        publication.replace_table(
            PEOPLE,
            accounts_by_person.agg(
                F.count("*").alias("accounts"), *latest_attribute_aggregates(), *totals
            ),
        )
    return publication.current
