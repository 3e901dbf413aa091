"""Landing tables, the drop folder of exports, header maps and file decoders."""
