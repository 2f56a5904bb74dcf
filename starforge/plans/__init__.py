"""Load steps and reports composed from the operators: extracts, dimensions, facts,
whole loads, data checks and analytics over the loaded star."""
