"""Test the source parsing plans against the brute-force reference implementation."""

import ast
import json
from collections import Counter, defaultdict

from codeloom.operators.corpus import EXCLUDED_DIRECTORIES
from codeloom.plans import corpus, parsing
from tests.support import brute_force
from tests.support.brute_force import (
    DEFINITION_TYPES,
    FUNCTION_TYPES,
    kind,
    load_parsed_files,
    load_python_files,
    start,
)
from tests.support.tables import assert_same_rows, collect_dicts, collect_tuples


def is_selected(path):
    *folders, name = path.split("/")
    return not name.startswith("test_") and not {"tests", *EXCLUDED_DIRECTORIES} & set(
        folders
    )


def test_decoding_and_hashing(spark, data_dir):
    expected_decoded, expected_hashes = [], []
    source_rows = brute_force.read_source_table(data_dir)
    for key, file in load_python_files(data_dir).items():
        if file.text is None:
            expected_decoded.append((*key, None, None, None, None))
            expected_hashes.append((*key, None, None))
            continue
        raw = source_rows[key]["content"]
        normalized = brute_force.tidy(file.text)
        has_invalid_utf8 = raw.decode(errors="ignore").encode() != raw
        expected_decoded.append(
            (
                *key,
                file.text,
                has_invalid_utf8,
                len(file.text.encode()),
                max(len(file.text.splitlines()), 1),
            )
        )
        expected_hashes.append(
            (*key, normalized, brute_force.digest(file.path, normalized))
        )
    assert_same_rows(
        collect_tuples(corpus.decode_sources(spark, data_dir)), expected_decoded
    )
    assert_same_rows(
        collect_tuples(corpus.normalized_content_hashes(spark, data_dir)),
        expected_hashes,
    )


def test_file_metadata(spark, data_dir):
    expected = [
        (*key, *file.metadata.values())
        for key, file in load_parsed_files(data_dir).items()
    ]
    assert_same_rows(collect_tuples(parsing.file_metadata(spark, data_dir)), expected)


def test_parse_errors(spark, data_dir):
    source_rows = brute_force.read_source_table(data_dir)
    expected = [
        (
            *key,
            source_rows[key]["event_time"],
            kind(error),
            getattr(error, "lineno", None),
            getattr(error, "offset", None),
        )
        for key, file in load_python_files(data_dir).items()
        if (error := file.error)
    ]
    actual = collect_tuples(parsing.parse_errors(spark, data_dir))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(message for *_, message in actual)


def test_statement_nodes(spark, data_dir):
    expected = [
        (
            *key,
            *start(node),
            kind(node),
            file.scope(step),
            file.name(node) or kind(node),
        )
        + (ast.dump(node, show_empty=True)[:1200], file.node_id(node))
        for key, file in load_parsed_files(data_dir).items()
        for node, step in file.first.items()
        if isinstance(node, ast.stmt)
    ]
    assert_same_rows(collect_tuples(parsing.statement_nodes(spark, data_dir)), expected)


def test_top_syntax_kinds(spark, data_dir):
    counts_per_file = [
        Counter(map(kind, file.first)) for file in load_parsed_files(data_dir).values()
    ]
    top_kinds = sorted(
        sum(counts_per_file, Counter()).items(), key=lambda item: (-item[1], item[0])
    )[:20]
    expected = [
        (name, node_count, sum(name in kinds for kinds in counts_per_file), rank)
        for rank, (name, node_count) in enumerate(top_kinds, 1)
    ]
    assert_same_rows(
        collect_tuples(parsing.top_syntax_kinds(spark, data_dir)), expected
    )


def test_containment_edges(spark, data_dir):
    expected = []
    for key, file in load_parsed_files(data_dir).items():
        visit_counts = Counter(step.node for step in file.visits)
        for (parent, child), occurrences in Counter(
            (step.parent, step.node) for step in file.visits[1:]
        ).items():
            event_count = (
                visit_counts[child] if start(child)[0] else visit_counts[parent]
            )
            expected += [
                (
                    *key,
                    kind(parent),
                    *start(parent),
                    kind(child),
                    *start(child),
                    event_count,
                )
            ] * (occurrences // event_count)
    assert_same_rows(
        collect_tuples(parsing.containment_edges(spark, data_dir)), expected
    )


def test_control_flow_edges(spark, data_dir):
    expected = [
        (*key, *start(source), *start(target), edge_type)
        for key, file in load_parsed_files(data_dir).items()
        for source, target, edge_type in file.successions
    ]
    assert_same_rows(
        collect_tuples(parsing.control_flow_edges(spark, data_dir)), expected
    )


def test_definition_edges(spark, data_dir):
    expected = [
        (*key, *start(step.node), step.node.id, kind(step.parent), *start(step.parent))
        for key, file in load_parsed_files(data_dir).items()
        for step in file.visits
        if step.assigned
    ]
    assert_same_rows(
        collect_tuples(parsing.definition_edges(spark, data_dir)), expected
    )


def test_scope_bindings(spark, data_dir):
    binding_types = {"arg": "parameter", "ExceptHandler": "handler", "Name": "other"}
    expected = [
        (
            *key,
            *start(node),
            step.bound_name,
            (
                "assignment"
                if step.assigned
                else binding_types.get(kind(node), "definition")
            ),
        )
        + (file.scope(step),)
        for key, file in load_parsed_files(data_dir).items()
        for node, step in {
            step.node: step for step in file.steps if step.bound_name
        }.items()
    ]
    assert_same_rows(collect_tuples(parsing.scope_bindings(spark, data_dir)), expected)


def test_def_use_edges(spark, data_dir):
    expected = {
        (*key, *start(step.node), kind(definition), *start(definition), step.node.id)
        for key, file in load_parsed_files(data_dir).items()
        for step, definition in file.reads
    }
    assert_same_rows(collect_tuples(parsing.def_use_edges(spark, data_dir)), expected)


def test_call_sites_and_resolved_call_edges(spark, data_dir):
    expected_sites, expected_edges, edge_ids = [], [], set()
    for key, file in load_parsed_files(data_dir).items():
        edge_ids |= {
            (edge["edge_id"], edge["source_id"], edge["target_id"])
            for edge in file.edges
        }
        for step, callee, target in file.calls:
            if file.first[step.node] is step:
                expected_sites.append(
                    (*key, *start(step.node), callee, file.scope(step))
                )
                target_id = (
                    file.node_id(target) if target else file.external_id(step, callee)
                )
                target_fields = kind(target) if target else "Constant", *start(target)
                expected_edges.append(
                    (
                        *expected_sites[-1],
                        file.node_id(step.node),
                        target_id,
                        *target_fields,
                    )
                )
    assert_same_rows(
        collect_tuples(parsing.call_sites(spark, data_dir)), expected_sites
    )
    resolved = collect_dicts(parsing.resolved_call_edges(spark, data_dir))
    assert all(
        (row.pop("resolution") == "external") == (row["target_line"] is None)
        for row in resolved
    )
    assert all(
        (row.pop("edge_id"), row["source_id"], row["target_id"]) in edge_ids
        for row in resolved
    )
    assert_same_rows([tuple(row.values()) for row in resolved], expected_edges)


def test_declaration_index(spark, data_dir):
    expected = []
    for key, file in load_parsed_files(data_dir).items():
        for step in file.of_type(*DEFINITION_TYPES):
            node, is_function = step.node, isinstance(step.node, FUNCTION_TYPES)
            is_method = is_function and [
                kind(outer) for outer in step.definitions[-1:]
            ] == ["ClassDef"]
            param_names = (
                [parameter.arg for parameter in brute_force.parameters(node)]
                if is_function
                else []
            )
            qualname = f"{file.scope(step)}.{node.name}"
            expected.append(
                (
                    *key,
                    *start(node),
                    node.end_lineno,
                    kind(node),
                    qualname,
                    is_method,
                    param_names,
                )
            )
    assert_same_rows(
        collect_tuples(parsing.declaration_index(spark, data_dir)), expected
    )


def test_cloned_functions(spark, data_dir):
    clone_groups = defaultdict(list)
    latest_snapshots = brute_force.get_latest_snapshots(data_dir)
    for (repo, commit, path), file in load_parsed_files(data_dir).items():
        for node in (
            step.node
            for step in file.of_type(*FUNCTION_TYPES)
            if (repo, commit) in latest_snapshots
        ):
            if (
                sum(isinstance(descendant, ast.stmt) for descendant in ast.walk(node))
                > 3
            ):
                unnamed_node = type(node)(**dict(ast.iter_fields(node)) | {"name": ""})
                clone_groups[ast.dump(unnamed_node)].append(
                    (repo, path, node.lineno, node.name)
                )
    expected = [
        (*member, len(group), len({repo for repo, *_ in group}), *min(group)[:3])
        for group in clone_groups.values()
        for member in group
        if len(group) > 1
    ]
    assert expected
    assert_same_rows(
        collect_tuples(parsing.cloned_functions(spark, data_dir)), expected
    )


def expected_events(data_dir, files):
    source_rows, events = brute_force.read_source_table(data_dir), []
    for (repo, commit, path), file in files.items():
        event_time = (
            source_rows[repo, commit, path]["event_time"].isoformat(
                timespec="microseconds"
            )
            + "Z"
        )
        header = {
            "schema_version": 1,
            "event_time": event_time,
            "repo": repo,
            "commit_sha": commit,
            "file_path": path,
        }
        events += [
            ("cpg.nodes", node["element_id"], header | node) for node in file.nodes
        ]
        events += [("cpg.edges", edge["edge_id"], header | edge) for edge in file.edges]
        if file.error:
            position = {
                name: getattr(file.error, name, None) for name in ["lineno", "offset"]
            }
            properties = {
                name: value for name, value in position.items() if value is not None
            }
            events.append(
                (
                    "parser.errors",
                    path,
                    header | {"error_type": kind(file.error), "properties": properties},
                )
            )
        else:
            events.append(
                ("source.metadata", path, header | file.metadata | {"properties": {}})
            )
    return Counter(
        json.dumps(dict(zip(["topic", "key", "value"], event)), sort_keys=True)
        for event in events
    )


def test_graph_tables_are_deduplicated_by_id(spark, odd_dir):
    expected = Counter()
    for key, file in load_parsed_files(odd_dir).items():
        expected.update(
            (*key, node["element_id"], node["kind"], node["label"], None, None)
            for node in file.nodes
        )
        expected.update(
            (*key, e["edge_id"], e["edge_type"], None, e["source_id"], e["target_id"])
            for e in file.edges
        )
    columns = [
        "repo",
        "commit_sha",
        "file_path",
        "id",
        "kind",
        "label",
        "source_id",
        "target_id",
        "occurrences",
    ]
    actual = collect_tuples(parsing.corpus_graph_tables(spark, odd_dir), *columns)
    assert_same_rows(
        actual, [(*row, occurrences) for row, occurrences in expected.items()]
    )


def test_sources_to_stores_persists_published_events_idempotently(
    spark, odd_dir, tmp_path
):
    expected = []
    for snapshot in brute_force.get_latest_snapshots(odd_dir):
        files = [
            file
            for key, file in load_python_files(odd_dir).items()
            if key[:2] == snapshot and is_selected(file.path)
        ]
        parsed = [file for file in files if file.tree]
        totals = [
            sum(file.metadata[name] for file in parsed)
            for name in ["class_count", "function_count", "import_count"]
        ]
        node_ids = {node["element_id"] for file in parsed for node in file.nodes}
        edge_ids = {edge["edge_id"] for file in parsed for edge in file.edges}
        if files:
            expected.append(
                (
                    *snapshot,
                    len(parsed),
                    len(files) - len(parsed),
                    *totals,
                    len(parsed),
                    0,
                    len(node_ids),
                    len(edge_ids),
                )
            )
    for _ in range(2):
        assert_same_rows(
            collect_tuples(parsing.sources_to_stores(spark, odd_dir, str(tmp_path))),
            expected,
        )
