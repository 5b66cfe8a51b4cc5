"""Order warehouse loads, feeds, maintenance, audits and reports, built from the operators."""
