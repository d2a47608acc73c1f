"""Restrict a dashboard user's SQL to an allowlist of tables.

Spark SQL can read any file by path, call any static Java method and run shell commands. Each statement is therefore
parsed by Spark and its logical plan is inspected before anything in it is resolved.
"""

from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_REFLECTION_FUNCTIONS = {"java_method", "reflect", "try_reflect"}
_ALLOWED_TABLE_FUNCTIONS = {
    "explode",
    "explode_outer",
    "inline",
    "posexplode",
    "range",
    "stack",
}
# Plan nodes that run a shell command, or that resolve an identifier only after this check.
_FORBIDDEN_NODES = {
    "ScriptTransformation",
    "PlanWithUnresolvedIdentifier",
    "ExpressionWithUnresolvedIdentifier",
}


class ForbiddenQueryError(ValueError):
    """A query tries to access something other than the allowed tables."""


def validate_query_access(
    spark: SparkSession, query: str, allowed_tables: Collection[str]
) -> None:
    """Raise ForbiddenQueryError unless `query` reads only `allowed_tables` and its own common table expressions."""
    if "${" in query:
        raise ForbiddenQueryError(
            "A query may not substitute settings or environment variables."
        )
    referenced_tables, cte_names = set(), set()
    for node_type, node in _walk_plan(
        spark, spark._jsparkSession.sessionState().sqlParser().parsePlan(query)
    ):
        if node_type in _FORBIDDEN_NODES:
            raise ForbiddenQueryError("A query may not use TRANSFORM or IDENTIFIER.")
        if node_type == "UnresolvedRelation":
            referenced_tables.add(node.tableName().lower())
        elif node_type == "UnresolvedWith":
            cte_relations = node.cteRelations()
            cte_names |= {
                cte_relations.apply(i)._1().lower() for i in range(cte_relations.size())
            }
        elif node_type == "UnresolvedFunction":
            if (
                node.nameParts().size() > 1
                or node.nameParts().last().lower() in _REFLECTION_FUNCTIONS
            ):
                raise ForbiddenQueryError(
                    f"A query may not call {node.nameParts().mkString('.')}."
                )
        elif (
            node_type == "UnresolvedTableValuedFunction"
            and node.name().mkString(".").lower() not in _ALLOWED_TABLE_FUNCTIONS
        ):
            raise ForbiddenQueryError(
                f"A query may not call {node.name().mkString('.')}."
            )
    for name in sorted(referenced_tables.difference(allowed_tables)):
        # Outside its scope, a CTE name would resolve to a catalog table with the same name.
        if name not in cte_names or "." in name or spark.catalog.tableExists(name):
            raise ForbiddenQueryError(
                f"A query may not read {name}, only {', '.join(allowed_tables)}."
            )


def _walk_plan(
    spark: SparkSession, plan: JavaObject
) -> Iterator[tuple[str, JavaObject]]:
    """Yield `(node_type, node)` for each node of a parsed plan, traversing all fields to cover subqueries and windows."""
    product_class, iterable_class = map(
        spark._jvm.java.lang.Class.forName,
        ("scala.Product", "scala.collection.Iterable"),
    )
    stack = [plan]
    while stack:
        node = stack.pop()
        if iterable_class.isInstance(node):
            fields = node.iterator()
        elif product_class.isInstance(node):
            yield node.productPrefix(), node
            fields = node.productIterator()
        else:
            continue
        while fields.hasNext():
            if isinstance(field := fields.next(), JavaObject):
                stack.append(field)
