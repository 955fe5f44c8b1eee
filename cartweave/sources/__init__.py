"""Table reads and atomic writes, so that a job can be safely interrupted at any point."""
