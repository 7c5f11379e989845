-- Valid, de-duplicated trades.
@clean_trades@
