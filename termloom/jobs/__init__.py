"""End-to-end batch jobs. Each one can be interrupted at any point and safely rerun."""
