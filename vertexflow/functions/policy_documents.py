"""Policy documents as column expressions: what a rule says about a resource's type and body.

A document is JSON with a rule ``if`` and an ``effect`` under ``then``, either at the top or as
``properties.policyRule``. An effect may refer to a parameter of the document, whose default value then counts.
Rules nest ``allOf`` and ``anyOf`` over conditions. A condition names a ``field`` and says what it ``equals``,
or whether it ``exists``.

* Field ``type`` is the resource's type. Any other name ends in a path into the body, after its last slash:
  ``a.b`` is ``b`` inside ``a``, and ``a[*].b`` is ``b`` in the elements of the list ``a``.
* ``equals`` ignores case and reads booleans as text. With ``[*]``, one element is enough.
* ``exists`` means present and not null. With ``[*]``, some element must have a value that is not empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vertexflow.functions.policy_rule import check_effect

_PATH = re.compile(r"\w+(\[\*\])?(\.\w+(\[\*\])?)*")
_PARAMETER = re.compile(r"\[parameters\('(\w+)'\)\]")


def read_policy(document: str) -> tuple[dict, str]:
    """The rule and the effect of a policy document."""
    properties = json.loads(document)
    properties = properties.get("properties", properties)
    rule = properties.get("policyRule", properties)
    effect = rule["then"]["effect"]
    if parameter := _PARAMETER.fullmatch(effect):
        effect = properties["parameters"][parameter[1]]["defaultValue"]
    check_effect(effect)
    return rule["if"], effect


def _some(value: Column, path: str, test: Callable[[Column, str], Column]) -> Column:
    """Whether ``test`` holds for the value at ``path``, or for one of them where the path leads through lists."""
    head, is_list, rest = path.partition("[*]")
    if not is_list:
        return test(value, f"$.{head}" if head else "$")
    elements = F.coalesce(F.try_variant_get(value, f"$.{head}", "array<variant>"), F.array().cast("array<variant>"))
    return F.exists(elements, lambda element: _some(element, rest.removeprefix("."), test))


def _text(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def _has_value(value: Column, path: str) -> Column:
    found = F.try_variant_get(value, path, "variant")
    return found.isNotNull() & ~F.coalesce(F.is_variant_null(found), F.lit(False))


def _condition(condition: dict, resource_type: Column, body: Column) -> Column:
    kind = set(condition) - {"field"}
    if "field" not in condition or kind not in ({"equals"}, {"exists"}):
        raise ValueError(f"a condition has a field and either equals or exists, not {condition}")
    wanted = str(condition[kind.pop()]).lower()
    if condition["field"] == "type":
        is_met = F.lower(resource_type) == wanted if "equals" in condition else resource_type.isNotNull() == (wanted == "true")
        return F.coalesce(is_met, F.lit(False))
    path = condition["field"].rsplit("/", 1)[-1]
    if not _PATH.fullmatch(path):
        raise ValueError(f"{condition['field']!r} does not end in a path into a body")
    if "equals" in condition:
        return _some(body, path, lambda value, at: F.coalesce(F.lower(_text(value, at)) == wanted, F.lit(False)))
    if wanted not in ("true", "false"):
        raise ValueError(f"exists is true or false, not {wanted!r}")
    in_list = "[*]" in path
    found = _some(body, path, lambda value, at: _has_value(value, at) & (F.coalesce(_text(value, at) != "", F.lit(True)) if in_list else F.lit(True)))
    return found if wanted == "true" else ~found


def meets(rule: dict, resource_type: Column, body: Column) -> Column:
    """Whether a resource, given its type and its body as a VARIANT, meets a rule."""
    for key, combine, empty in (("allOf", Column.__and__, True), ("anyOf", Column.__or__, False)):
        if key in rule:
            if len(rule) > 1:
                raise ValueError(f"{key} stands alone, not beside {sorted(set(rule) - {key})}")
            return reduce(combine, [meets(part, resource_type, body) for part in rule[key]], F.lit(empty))
    return _condition(rule, resource_type, body)
