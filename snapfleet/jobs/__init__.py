"""Jobs that write data, such as backup, restore and purge. Each is safe to restart."""
