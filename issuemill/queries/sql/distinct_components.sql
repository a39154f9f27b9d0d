SELECT DISTINCT project, section AS components FROM open_listing
