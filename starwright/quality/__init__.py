"""Built-in warehouse quality checks, user-defined rules, and order line defect reports."""
