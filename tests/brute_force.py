"""Brute-force reference implementations of the library's distributed algorithms."""


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings, in code points."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def components(edges):
    """Return connected components as sorted (node, smallest node in component, component size) tuples."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )
