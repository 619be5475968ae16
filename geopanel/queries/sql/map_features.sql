SELECT *, 'block ' || ord AS shape FROM tax_blocks
