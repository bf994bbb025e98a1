"""The reporting model, its measures and the reports built from them."""
