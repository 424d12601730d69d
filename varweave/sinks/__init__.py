"""Writers: annotated tables, locus lists and VCF exports."""
