"""Deletes that enforce the model's foreign keys with CASCADE or RESTRICT semantics.

Only the table dependency graph is traversed on the driver. Keys stay in DataFrames throughout.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lodgemart.model import RELATIONS, Field, Table
from lodgemart.operators.joins import (
    flag_matches,
    lookup_join,
    null_safe_lookup_join,
    union_all,
)
from lodgemart.operators.rules import ChangeRefused
from lodgemart.sources.scratch import staged
from lodgemart.sources.tables import Tables, empty_dataframe, with_admins

BLOCKERS_SCHEMA = "table_name string, rule_name string, row_key string"


class Deletion:
    """A plan for a cascading delete from the table ``name``.

    ``selection`` is a row predicate, or a DataFrame of distinct keys that exist in the table.
    ``reached`` holds the tables affected by the cascade. Tables are loaded lazily.
    """

    def __init__(
        self, tables: Tables, name: str, selection: Column | DataFrame
    ) -> None:
        self.tables = tables
        self.name = name
        self.selection = selection
        self.reached = find_cascade_targets(name)

    def doomed(self, name: str) -> DataFrame:
        """Return the keys to delete from a table, each with the ``root`` key it cascades from."""
        key = RELATIONS[name].key
        field = self.reached[name]
        if field is None:
            rows = self.selection
            if isinstance(rows, Column):
                rows = self.tables.once(name, *key, where=rows)
            return rows.select(*key, F.col(key[0]).alias("root"))
        rows = self.tables.once(name, field.name)
        parent_keys = self._doomed_parents(field)
        # Role tables share the user's primary key. A plain join still allows skewed partitions
        # to be split in the next lookup on that key.
        if key == [field.name]:
            return rows.join(parent_keys, field.name)
        return lookup_join(rows, parent_keys, field.name).select(*key, "root")

    def _doomed_parents(self, field: Field) -> DataFrame:
        return self.doomed(field.parent).toDF(field.name, "root")

    def blockers(self) -> DataFrame:
        """Return ``table_name, rule_name, row_key`` for each reference that blocks the delete."""
        references = blocking_references(self.reached)
        if not references:
            return empty_dataframe(
                self.doomed(self.name).sparkSession, StructType.fromDDL(BLOCKERS_SCHEMA)
            )
        reference_dfs = []
        for child, group in groupby(references, key=itemgetter(0)):
            fields = [field for _, field in group]
            stack_args = ", ".join(
                f"'{field.name}', '{field.parent}', {field.name}" for field in fields
            )
            stack_expr = (
                f"stack({len(fields)}, {stack_args}) AS (rule_name, parent, id)"
            )
            child_df = self.tables.once(child.name, *(field.name for field in fields))
            reference_dfs.append(
                child_df.selectExpr(
                    f"'{child.name}' child", f"{child.key[0]} key", stack_expr
                )
            )
        delete_keys = union_all(
            self.doomed(parent)
            .toDF("id", "root")
            .selectExpr(f"'{parent}' AS parent", "id")
            for parent in sorted({field.parent for _, field in references})
        )
        violations_df = null_safe_lookup_join(
            union_all(reference_dfs).dropna(),
            delete_keys,
            ["parent", "id"],
            "left_semi",
        )
        return violations_df.selectExpr(
            "child AS table_name", "rule_name", "string(key) AS row_key"
        )

    def blocked_roots(self) -> DataFrame:
        """Return the distinct ``root`` keys whose delete is blocked by a foreign key."""
        blocked_dfs = [
            self._doomed_parents(field).join(
                self.tables[child.name].select(field.name).distinct(),
                field.name,
                "left_semi",
            )
            for child, field in blocking_references(self.reached)
        ]
        return (
            union_all(blocked_dfs or [self.doomed(self.name).limit(0)])
            .select("root")
            .distinct()
        )

    def flagged(self, name: str) -> DataFrame:
        """Return an affected table's deduplicated rows with a ``doomed`` delete flag."""
        df = self.tables.as_declared(name)
        field = self.reached[name]
        if field is None and isinstance(self.selection, Column):
            return df.withColumn("doomed", self.selection.eqNullSafe(True))
        delete_keys = self._doomed_parents(field) if field else self.doomed(name)
        return flag_matches(df, delete_keys.drop("root"), "doomed")

    def remaining(self) -> dict[str, DataFrame]:
        """Return the deduplicated rows left in each affected stored table after the delete."""
        if self.name not in self.tables.declared:
            return {"users": with_admins(self.tables["users"], self._unselected())}
        remaining_dfs = {self.name: self._unselected()}
        for name, field in self.reached.items():
            if field and name in self.tables.declared:
                df = self.tables.as_declared(name)
                parent_keys = self._doomed_parents(field)
                remaining_dfs[name] = lookup_join(
                    df, parent_keys, field.name, "left_anti"
                )
        return remaining_dfs

    def _unselected(self) -> DataFrame:
        if isinstance(self.selection, Column):
            return self.tables.as_declared(
                self.name, where=~self.selection.eqNullSafe(True)
            )
        key = RELATIONS[self.name].key
        return lookup_join(
            self.tables.as_declared(self.name), self.doomed(self.name), key, "left_anti"
        )


def find_cascade_targets(name: str) -> dict[str, Field | None]:
    """Map each table affected by a delete to the foreign key it cascades through, parents first."""
    targets = {name: None}
    for child in RELATIONS.values():
        for field in child.references:
            if field.cascade and field.parent in targets:
                targets[child.name] = field
    return targets


def blocking_references(parents: Collection[str]) -> list[tuple[Table, Field]]:
    """Return the non-cascading foreign keys that reference any table in ``parents``."""
    return [
        (child, field)
        for child in RELATIONS.values()
        for field in child.references
        if not field.cascade and field.parent in parents
    ]


def cascade_delete(tables: Tables, name: str, keys: DataFrame) -> Tables:
    """Return the tables after deleting the rows matching ``keys`` and cascading to child rows.

    Raises ``ChangeRefused`` if a non-cascading foreign key references any of those rows.
    """
    key = RELATIONS[name].key
    existing_keys = lookup_join(
        tables.keys(name), keys.select(*key).distinct(), key, "left_semi"
    )
    deletion = Deletion(tables, name, staged(existing_keys))
    ChangeRefused.raise_if_any(f"delete from {name}", deletion.blockers())
    return tables.replace(**deletion.remaining())
