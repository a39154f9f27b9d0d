{{info_cells}}
