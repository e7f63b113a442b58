"""Column-expression builders shared by parsers, rules and reports."""
